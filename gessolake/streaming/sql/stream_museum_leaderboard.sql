SELECT museum_id, count(*) AS no_of_paintings,
       dense_rank() OVER (ORDER BY no_of_paintings DESC) AS rnk
FROM clean_artwork WHERE museum_id IS NOT NULL GROUP BY museum_id QUALIFY rnk <= 5
