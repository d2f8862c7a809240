WITH largest AS (
    SELECT museum_id, count(*) AS n FROM clean_artwork WHERE museum_id IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, museum_id LIMIT 5
)
SELECT museum_id, name, n AS no_of_paintings FROM largest JOIN museum USING (museum_id)
