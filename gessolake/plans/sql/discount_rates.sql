SELECT work_id, size_id,
       (regular_price::DECIMAL(19, 2) - sale_price)::DOUBLE * 100 / nullif(regular_price, 0)::DOUBLE
           AS percent_off
FROM product_size
