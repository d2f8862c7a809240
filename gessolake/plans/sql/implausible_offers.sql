SELECT * FROM product_size
WHERE sale_price > regular_price::DECIMAL(38, 2) * 2
   OR (regular_price > 0 AND coalesce(sale_price, 0) <= 0)
