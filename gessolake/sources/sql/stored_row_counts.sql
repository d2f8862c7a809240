SELECT 'artist' AS table_name, count(*) AS n_rows FROM artist
UNION ALL SELECT 'museum', count(*) FROM museum
UNION ALL SELECT 'museum_hours', count(*) FROM museum_hours
UNION ALL SELECT 'canvas_size', count(*) FROM canvas_size
UNION ALL SELECT 'artwork', count(*) FROM artwork
UNION ALL SELECT 'product_size', count(*) FROM product_size
UNION ALL SELECT 'work_subject', count(*) FROM work_subject
UNION ALL SELECT 'image_link', count(*) FROM image_link
