SELECT *, max(tier) OVER size AS n_tiers, max(sale_price) OVER size AS size_max_price
FROM (
    SELECT work_id, size_id, sale_price,
           dense_rank() OVER (PARTITION BY size_id ORDER BY sale_price NULLS FIRST) AS tier
    FROM product_size
)
WINDOW size AS (PARTITION BY size_id)
