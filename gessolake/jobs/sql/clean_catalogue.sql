WITH sizes(table_name, n_raw, n_clean) AS (
    SELECT 'artist', count(*), count(*) FROM artist
    UNION ALL SELECT 'museum', count(*), count(*) FROM museum
    UNION ALL SELECT 'canvas_size', count(*), count(*) FROM canvas_size
    UNION ALL SELECT 'artwork', count(*), (SELECT count(*) FROM clean_artwork) FROM artwork
    UNION ALL SELECT 'image_link', count(*), (SELECT count(*) FROM clean_image_link) FROM image_link
    UNION ALL
    SELECT 'museum_hours', count(*), (SELECT count(*) FROM clean_museum_hours) FROM museum_hours
    UNION ALL
    SELECT 'product_size', count(*), (SELECT count(*) FROM clean_product_size) FROM product_size
    UNION ALL
    SELECT 'work_subject', count(*), (SELECT count(*) FROM clean_work_subject) FROM work_subject
)
SELECT *, n_raw - n_clean AS n_removed FROM sizes
