SELECT artist_id, count(*) AS n_works, rank() OVER (ORDER BY n_works DESC) AS rnk
FROM clean_artwork WHERE artist_id IS NOT NULL GROUP BY artist_id
