SELECT *, (regular_price::DECIMAL(19, 2) - sale_price)::DECIMAL(19, 2) AS saving FROM product_size
