SELECT * FROM museum_hours
QUALIFY row_number() OVER (
    PARTITION BY museum_id, day ORDER BY open NULLS FIRST, close NULLS FIRST
) <> 2
