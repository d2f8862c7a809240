SELECT DISTINCT museum_id, name AS museum_name, city, state, country, 'Sunday' AS day
FROM museum SEMI JOIN (
    SELECT museum_id FROM clean_museum_hours WHERE day = 'Sunday'
    INTERSECT SELECT museum_id FROM clean_museum_hours WHERE day = 'Monday'
) USING (museum_id)
