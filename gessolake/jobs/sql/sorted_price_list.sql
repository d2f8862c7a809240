SELECT row_number() OVER (
           ORDER BY sale_price DESC NULLS LAST, work_id NULLS FIRST, size_id NULLS FIRST
       ) AS list_position, *
FROM clean_product_size ORDER BY list_position
