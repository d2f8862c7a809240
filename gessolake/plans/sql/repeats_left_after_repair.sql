SELECT museum_id, day, count(*) AS n_entries
FROM clean_museum_hours GROUP BY ALL HAVING n_entries > 1
