WITH dearest AS (FROM product_size QUALIFY sale_price IS NOT DISTINCT FROM max(sale_price) OVER ())
SELECT label AS canva_size, sale_price AS price FROM dearest JOIN canvas_size USING (size_id)
