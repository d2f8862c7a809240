SELECT max(sale_price) AS sale_price, max(regular_price) AS regular_price FROM product_size
