WITH dearest AS (FROM product_size QUALIFY sale_price = max(sale_price) OVER ())
SELECT * FROM product_size WHERE work_id = (SELECT min(work_id) FROM dearest)
