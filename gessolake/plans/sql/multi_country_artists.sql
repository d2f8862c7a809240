WITH shown AS (SELECT DISTINCT artist_id, country FROM clean_artwork JOIN museum USING (museum_id)),
spread AS (SELECT artist_id, count(*) AS n FROM shown GROUP BY artist_id)
SELECT artist_id, full_name, n AS no_of_paintings
FROM artist JOIN spread USING (artist_id) WHERE n > 1 ORDER BY n DESC
