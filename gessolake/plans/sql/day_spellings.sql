SELECT upper(day) AS day_name, count(*) AS n_entries, count(DISTINCT day) AS n_spellings
FROM museum_hours GROUP BY ALL
