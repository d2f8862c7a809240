SELECT work_id, size_id, sale_price, max(sale_price) OVER (PARTITION BY work_id) AS work_top_price
FROM product_size
