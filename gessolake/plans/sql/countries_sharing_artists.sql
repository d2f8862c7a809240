WITH shown AS (SELECT DISTINCT artist_id, country FROM clean_artwork JOIN museum USING (museum_id))
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_artists
FROM shown a JOIN shown b ON a.artist_id = b.artist_id AND a.country < b.country
GROUP BY ALL
