SELECT *,
       row_number() OVER (offer ORDER BY sale_price NULLS FIRST, regular_price NULLS FIRST)
           AS copy_no,
       count(*) OVER offer AS n_copies
FROM product_size
WINDOW offer AS (PARTITION BY work_id, size_id)
QUALIFY n_copies > 1
