SELECT museum_id, count(*) AS n_works, dense_rank() OVER (ORDER BY n_works DESC) AS tier
FROM clean_artwork WHERE museum_id IS NOT NULL GROUP BY museum_id
