SELECT country, string_agg(DISTINCT city, ', ' ORDER BY city) AS cities, count(*) AS no_of_museums
FROM museum WHERE country IS NOT NULL AND NOT regexp_matches(city, '[0-9]')
GROUP BY country
QUALIFY count(DISTINCT city) = max(count(DISTINCT city)) OVER ()
