WITH weeks AS (SELECT list(lower(day)) AS days FROM clean_museum_hours GROUP BY museum_id)
SELECT count(*) FILTER (len(days) = 7) AS no_of_museums,
       count(*) FILTER (len(days) >= 7) AS museums_all_day_open,
       count(*) FILTER (
           days @> ['sunday', 'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday']
       ) AS museums_all_weekdays
FROM weeks
