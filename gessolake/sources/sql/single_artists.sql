SELECT DISTINCT ON (artist_id) * FROM artist
WHERE artist_id IS NOT NULL ORDER BY full_name NULLS FIRST
