WITH dearest AS (FROM product_size QUALIFY sale_price = max(sale_price) OVER ())
SELECT size_id, label FROM canvas_size SEMI JOIN dearest USING (size_id)
