SELECT size_id, count(*) AS n_offers FROM product_size WHERE size_id IS NOT NULL
GROUP BY ALL ORDER BY n_offers DESC, size_id LIMIT 5
