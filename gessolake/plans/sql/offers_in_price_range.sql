SELECT work_id, size_id, sale_price,
       (sale_price::DECIMAL(19, 2) - min(sale_price) OVER ())::DECIMAL(19, 2) AS above_lowest,
       (max(sale_price) OVER () - sale_price::DECIMAL(19, 2))::DECIMAL(19, 2) AS below_highest
FROM product_size
