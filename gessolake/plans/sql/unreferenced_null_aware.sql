WITH absent(check_name, missing_id) AS (
    SELECT 'museum_without_work', museum_id FROM museum
    WHERE museum_id NOT IN (SELECT museum_id FROM artwork)
    UNION ALL SELECT 'artist_without_work', artist_id FROM artist
    WHERE artist_id NOT IN (SELECT artist_id FROM artwork)
    UNION ALL SELECT 'size_without_offer', size_id FROM canvas_size
    WHERE size_id NOT IN (SELECT size_id FROM product_size)
    UNION ALL SELECT 'work_without_image', work_id FROM artwork
    WHERE work_id NOT IN (SELECT work_id FROM image_link)
    UNION ALL SELECT 'unknown_artist', artist_id FROM artwork
    WHERE artist_id NOT IN (SELECT artist_id FROM artist)
    UNION ALL SELECT 'unknown_museum', museum_id FROM artwork
    WHERE museum_id NOT IN (SELECT museum_id FROM museum)
)
SELECT check_name, missing_id, count(*) AS n_rows FROM absent GROUP BY ALL
