SELECT * FROM clean_product_size
