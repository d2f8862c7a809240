WITH located AS (
    SELECT museum_id, min(country) AS home FROM museum GROUP BY museum_id
), works AS (
    SELECT work_id, artist_id, home FROM clean_artwork LEFT JOIN located USING (museum_id)
), offers AS (
    SELECT size_id, home FROM product_size LEFT JOIN works USING (work_id)
), placed(table_name, home) AS (
    SELECT 'artwork', home FROM works
    UNION ALL SELECT 'product_size', home FROM offers
    UNION ALL SELECT 'museum', home FROM museum LEFT JOIN located USING (museum_id)
    UNION ALL SELECT 'museum_hours', home FROM museum_hours LEFT JOIN located USING (museum_id)
    UNION ALL SELECT 'work_subject', home FROM work_subject LEFT JOIN works USING (work_id)
    UNION ALL SELECT 'image_link', home FROM image_link LEFT JOIN works USING (work_id)
    UNION ALL SELECT 'artist', home
    FROM artist LEFT JOIN (SELECT DISTINCT artist_id, home FROM works) USING (artist_id)
    UNION ALL SELECT 'canvas_size', home
    FROM canvas_size LEFT JOIN (SELECT DISTINCT size_id, home FROM offers) USING (size_id)
), counted AS (
    SELECT home, table_name, count(*) AS n FROM placed GROUP BY ALL
)
SELECT home AS country, t.table_name,
       coalesce(max(n) FILTER (c.table_name = t.table_name), 0) AS n_rows
FROM counted c, stored_row_counts t GROUP BY home, t.table_name
