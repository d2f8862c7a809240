SELECT * FROM product_size WHERE sale_price::DECIMAL(38, 2) * 2 < regular_price
