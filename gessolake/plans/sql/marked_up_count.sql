SELECT count(work_id) AS no_of_paintings, count(DISTINCT work_id) AS no_of_distinct_works
FROM product_size WHERE sale_price > regular_price
