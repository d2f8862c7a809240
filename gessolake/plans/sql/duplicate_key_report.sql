WITH keyed(table_name, key, entire) AS (
    SELECT 'artist', to_json(row(artist_id)), to_json(t) FROM artist t
    UNION ALL SELECT 'museum', to_json(row(museum_id)), to_json(t) FROM museum t
    UNION ALL SELECT 'museum_hours', to_json(row(museum_id, day)), to_json(t) FROM museum_hours t
    UNION ALL SELECT 'canvas_size', to_json(row(size_id)), to_json(t) FROM canvas_size t
    UNION ALL SELECT 'artwork', to_json(row(work_id)), to_json(t) FROM artwork t
    UNION ALL SELECT 'product_size', to_json(row(work_id, size_id)), to_json(t) FROM product_size t
    UNION ALL SELECT 'work_subject', to_json(row(work_id, subject)), to_json(t) FROM work_subject t
    UNION ALL SELECT 'image_link', to_json(row(work_id)), to_json(t) FROM image_link t
),
per_key AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT entire) AS variants
    FROM keyed GROUP BY table_name, key
)
SELECT table_name, count(copies) AS n_keys, count(*) FILTER (copies > 1) AS n_repeated_keys,
       count(*) FILTER (variants > 1) AS n_conflicting_keys,
       coalesce(sum(copies - 1), 0)::BIGINT AS n_surplus_rows,
       coalesce(max(copies), 0) AS max_copies
FROM table_layouts LEFT JOIN per_key USING (table_name)
GROUP BY table_name
