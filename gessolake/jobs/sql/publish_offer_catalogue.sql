WITH sizes AS (SELECT DISTINCT ON (size_id) * FROM canvas_size ORDER BY label NULLS FIRST)
SELECT p.*, w.name AS painting_name, style, full_name AS artist_name, m.name AS museum_name,
       country, label AS canvas_label
FROM clean_product_size p
JOIN clean_artwork w USING (work_id)
LEFT JOIN single_artists USING (artist_id)
LEFT JOIN single_museums m USING (museum_id)
LEFT JOIN sizes USING (size_id)
