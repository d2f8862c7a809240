SELECT * FROM product_size WHERE sale_price > regular_price
