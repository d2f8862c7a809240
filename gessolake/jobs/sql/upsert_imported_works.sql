WITH revised AS (
    SELECT try_cast(fields[1] AS BIGINT) AS work_id, fields[2] AS name,
           try_cast(fields[3] AS BIGINT) AS artist_id, fields[4] AS style,
           try_cast(fields[5] AS BIGINT) AS museum_id
    FROM checked_lines WHERE table_name = 'artwork' AND status = 'loaded' AND work_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY work_id)
)
SELECT *, 'inserted' AS action FROM revised ANTI JOIN clean_artwork USING (work_id)
UNION ALL SELECT *, 'unchanged' FROM clean_artwork ANTI JOIN revised USING (work_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM revised INTERSECT FROM clean_artwork)
UNION ALL SELECT *, 'updated'
FROM (FROM revised SEMI JOIN clean_artwork USING (work_id) EXCEPT FROM clean_artwork)
