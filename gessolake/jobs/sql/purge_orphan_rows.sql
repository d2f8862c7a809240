WITH works AS (SELECT work_id FROM artwork),
sizes(table_name, n_rows, n_kept) AS (
    SELECT 'product_size', count(*),
        count(*) FILTER (work_id IN (FROM works) AND size_id IN (SELECT size_id FROM canvas_size))
    FROM product_size
    UNION ALL
    SELECT 'work_subject', count(*), count(*) FILTER (work_id IN (FROM works)) FROM work_subject
    UNION ALL
    SELECT 'image_link', count(*), count(*) FILTER (work_id IN (FROM works)) FROM image_link
    UNION ALL
    SELECT 'museum_hours', count(*), count(*) FILTER (museum_id IN (SELECT museum_id FROM museum))
    FROM museum_hours
)
SELECT table_name, n_kept, n_rows - n_kept AS n_quarantined FROM sizes
