WITH held AS (
    SELECT museum_id, style, count(*) AS n FROM clean_artwork WHERE style IS NOT NULL GROUP BY ALL
)
SELECT name, style, n AS no_of_paintings
FROM held JOIN museum USING (museum_id)
WHERE n = (SELECT max(n) FROM held WHERE museum_id IS NOT NULL)
  AND style = (SELECT style FROM held GROUP BY style ORDER BY sum(n) DESC, style LIMIT 1)
