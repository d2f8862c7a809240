SELECT *, row_number() OVER (entry ORDER BY open NULLS FIRST, close NULLS FIRST) AS copy_no,
       count(*) OVER entry AS n_copies
FROM museum_hours
WINDOW entry AS (PARTITION BY museum_id, day)
