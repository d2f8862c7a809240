SELECT * FROM artwork
QUALIFY row_number() OVER (
    PARTITION BY work_id
    ORDER BY name NULLS FIRST, artist_id NULLS FIRST, style NULLS FIRST, museum_id NULLS FIRST
) = 1
