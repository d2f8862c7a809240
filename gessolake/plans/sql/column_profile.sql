WITH columns AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns SEMI JOIN table_layouts USING (table_name)
),
records(table_name, record) AS (
    SELECT 'artist', to_json(t) FROM artist t
    UNION ALL SELECT 'museum', to_json(t) FROM museum t
    UNION ALL SELECT 'museum_hours', to_json(t) FROM museum_hours t
    UNION ALL SELECT 'canvas_size', to_json(t) FROM canvas_size t
    UNION ALL SELECT 'artwork', to_json(t) FROM artwork t
    UNION ALL SELECT 'product_size', to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_size) t
    UNION ALL SELECT 'work_subject', to_json(t) FROM work_subject t
    UNION ALL SELECT 'image_link', to_json(t) FROM image_link t
)
SELECT table_name, column_name, count(record) AS n_rows, count(cell) AS n_values,
       count(DISTINCT cell) AS n_distinct,
       (max(length(cell)) FILTER (is_text))::INTEGER AS max_length
FROM (SELECT *, record ->> column_name AS cell FROM columns LEFT JOIN records USING (table_name))
GROUP BY table_name, column_name
