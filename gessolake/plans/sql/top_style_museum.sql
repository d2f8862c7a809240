WITH sizes AS (SELECT style, count(*) AS n FROM clean_artwork GROUP BY ALL)
SELECT m.name AS museum_name, style, count(*) AS no_of_paintings
FROM clean_artwork JOIN museum m USING (museum_id)
WHERE style IN (SELECT style FROM sizes WHERE n = (SELECT max(n) FROM sizes))
GROUP BY museum_id, m.name, style
QUALIFY no_of_paintings = max(count(*)) OVER ()
