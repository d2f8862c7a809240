WITH leaders AS (
    SELECT kind, place
    FROM (SELECT unnest(['country', 'city']) AS kind, unnest([country, city]) AS place FROM museum)
    WHERE place IS NOT NULL
    GROUP BY kind, place
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY kind)
)
SELECT string_agg(place, ', ' ORDER BY place) FILTER (kind = 'country') AS countries,
       string_agg(place, ', ' ORDER BY place) FILTER (kind = 'city') AS cities
FROM leaders
