WITH worded AS (
    SELECT *, if(regexp_matches(city, '[0-9]'), regexp_extract_all(city, '[^ ]+'), NULL) AS words
    FROM museum
), parted AS (
    SELECT museum_id, name, state, country,
           CASE WHEN words IS NULL THEN city ELSE nullif(
               array_to_string([w FOR w IN words IF NOT regexp_matches(w, '[0-9]')], ' '), ''
           ) END AS city,
           array_to_string([w FOR w IN words IF regexp_matches(w, '[0-9]')], ' ') AS city_code
    FROM worded
), agreed AS (
    SELECT city, min(country) AS usual FROM parted WHERE city <> ''
    GROUP BY city HAVING count(DISTINCT country) = 1
)
SELECT museum_id, name, city, state, coalesce(country, usual) AS country, city_code,
       country IS NULL AND usual IS NOT NULL AS country_filled
FROM parted LEFT JOIN agreed USING (city)
