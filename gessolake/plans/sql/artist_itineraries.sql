SELECT artist_id, country, count(*) AS n_works,
       dense_rank() OVER (PARTITION BY artist_id ORDER BY n_works DESC) AS tier
FROM clean_artwork JOIN (SELECT DISTINCT museum_id, country FROM museum) USING (museum_id)
WHERE artist_id IS NOT NULL GROUP BY artist_id, country
