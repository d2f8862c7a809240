WITH medians AS (
    SELECT size_id, list(sale_price ORDER BY sale_price)[(count(*) + 1) // 2] AS median_price
    FROM product_size WHERE sale_price IS NOT NULL GROUP BY size_id
)
SELECT work_id, size_id, sale_price, median_price, CASE
    WHEN sale_price > median_price::DECIMAL(38, 2) * 10 THEN 'high'
    WHEN sale_price::DECIMAL(38, 2) * 10 < median_price THEN 'low'
END AS side
FROM product_size JOIN medians USING (size_id) WHERE side IS NOT NULL
