SELECT country, artist_id, count(*) AS n_works,
       rank() OVER (PARTITION BY country ORDER BY n_works DESC) AS rnk
FROM clean_artwork JOIN (SELECT DISTINCT museum_id, country FROM museum) USING (museum_id)
WHERE artist_id IS NOT NULL AND country IS NOT NULL
GROUP BY country, artist_id QUALIFY rnk <= 5
