SELECT clock[-2:] AS ending, count(*) AS n_uses
FROM (SELECT unnest([open, close]) AS clock FROM museum_hours) GROUP BY ALL
