WITH texts(table_name, column_name, spelling) AS (
    SELECT 'artist', 'full_name', full_name FROM artist
    UNION ALL SELECT 'museum', 'city', city FROM museum
    UNION ALL SELECT 'museum', 'state', state FROM museum
    UNION ALL SELECT 'museum', 'country', country FROM museum
    UNION ALL SELECT 'museum_hours', 'day', day FROM museum_hours
    UNION ALL SELECT 'artwork', 'style', style FROM artwork
    UNION ALL SELECT 'work_subject', 'subject', subject FROM work_subject
),
counted AS (SELECT *, count(*) AS n_rows FROM texts GROUP BY ALL)
SELECT table_name, column_name, spelling,
       first(spelling) OVER (alike ORDER BY n_rows DESC, spelling) AS replaced_by, n_rows
FROM counted
WINDOW alike AS (PARTITION BY table_name, column_name, lower(rtrim(spelling, ' ')))
QUALIFY spelling <> replaced_by
