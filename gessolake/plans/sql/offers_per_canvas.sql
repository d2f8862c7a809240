SELECT size_id, label, n_offers
FROM canvas_size
JOIN (SELECT size_id, count(*) AS n_offers FROM product_size GROUP BY ALL) USING (size_id)
