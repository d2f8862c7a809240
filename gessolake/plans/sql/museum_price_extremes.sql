SELECT museum_id, work_id, size_id, sale_price, CASE sale_price
    WHEN max(sale_price) OVER (PARTITION BY museum_id) THEN 'EXPENSIVE'
    WHEN min(sale_price) OVER (PARTITION BY museum_id) THEN 'INEXPENSIVE'
END AS cost_flag
FROM clean_product_size JOIN clean_artwork USING (work_id)
WHERE museum_id IS NOT NULL QUALIFY cost_flag IS NOT NULL
