SELECT size_id, count(*) AS n_offers, count(*) FILTER (sale_price > regular_price) AS n_marked_up,
       count(*) FILTER (sale_price::DECIMAL(38, 2) * 2 < regular_price) AS n_deep_discount,
       min(sale_price) AS min_price,
       list(sale_price ORDER BY sale_price NULLS LAST)[(count(sale_price) + 1) // 2]
           AS median_price,
       max(sale_price) AS max_price
FROM clean_product_size GROUP BY size_id
