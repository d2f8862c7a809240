SELECT * FROM museum
WHERE museum_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY museum_id
    ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST, country NULLS FIRST
) = 1
