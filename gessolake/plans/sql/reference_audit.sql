WITH links(child_table, child_column) AS (
    VALUES ('artwork', 'artist_id'), ('artwork', 'museum_id'), ('museum_hours', 'museum_id'),
           ('product_size', 'work_id'), ('product_size', 'size_id'), ('work_subject', 'work_id'),
           ('image_link', 'work_id')
),
parents(child_column, id) AS (
    SELECT 'artist_id', artist_id FROM artist
    UNION SELECT 'museum_id', museum_id FROM museum
    UNION SELECT 'size_id', size_id FROM canvas_size
    UNION SELECT 'work_id', work_id FROM artwork
),
children(child_table, child_column, id) AS (
    SELECT 'artwork', 'artist_id', artist_id FROM artwork
    UNION ALL SELECT 'artwork', 'museum_id', museum_id FROM artwork
    UNION ALL SELECT 'museum_hours', 'museum_id', museum_id FROM museum_hours
    UNION ALL SELECT 'product_size', 'work_id', work_id FROM product_size
    UNION ALL SELECT 'product_size', 'size_id', size_id FROM product_size
    UNION ALL SELECT 'work_subject', 'work_id', work_id FROM work_subject
    UNION ALL SELECT 'image_link', 'work_id', work_id FROM image_link
),
findings AS (
    SELECT *, 'row' AS kind FROM children
    UNION ALL SELECT *, 'orphan' FROM children ANTI JOIN parents USING (child_column, id)
    UNION ALL SELECT *, 'unused'
    FROM (FROM links JOIN parents USING (child_column) EXCEPT FROM children)
)
SELECT child_table, child_column, count(*) FILTER (kind = 'row') AS n_rows,
       count(*) FILTER (kind = 'row' AND id IS NULL) AS n_null,
       count(id) FILTER (kind = 'orphan') AS n_orphan_rows,
       count(DISTINCT id) FILTER (kind = 'orphan') AS n_orphan_ids,
       count(id) FILTER (kind = 'unused') AS n_unused_ids
FROM links LEFT JOIN findings USING (child_table, child_column)
GROUP BY ALL
