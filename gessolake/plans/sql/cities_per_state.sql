SELECT country, state, string_agg(DISTINCT city, ', ' ORDER BY city) AS cities
FROM museum GROUP BY ALL
