WITH weeks AS (SELECT count(*) AS entries FROM clean_museum_hours GROUP BY museum_id)
SELECT count(*) AS museums_all_day_open FROM weeks WHERE entries >= 7
