SELECT size_id, CASE
    WHEN sale_price IS NULL OR regular_price IS NULL THEN 'unpriced'
    WHEN sale_price > regular_price THEN 'marked_up'
    WHEN sale_price = regular_price THEN 'full_price'
    WHEN sale_price::DECIMAL(38, 2) * 2 < regular_price THEN 'deep_discount'
    ELSE 'discount'
END AS band, count(*) AS n_offers
FROM product_size GROUP BY ALL
