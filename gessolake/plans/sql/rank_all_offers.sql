SELECT *, rank() OVER (ORDER BY sale_price DESC NULLS LAST) AS rank_desc,
       rank() OVER (ORDER BY sale_price NULLS FIRST) AS rank_asc,
       dense_rank() OVER (ORDER BY sale_price DESC NULLS LAST) AS dense_rank_desc,
       count(*) OVER () AS n_offers,
       min(sale_price) OVER () AS min_price, max(sale_price) OVER () AS max_price
FROM product_size
