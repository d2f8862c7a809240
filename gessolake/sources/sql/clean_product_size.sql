SELECT * FROM product_size
QUALIFY row_number() OVER (
    PARTITION BY work_id, size_id ORDER BY sale_price NULLS FIRST, regular_price NULLS FIRST
) = 1
