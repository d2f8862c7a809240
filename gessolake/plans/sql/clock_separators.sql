SELECT clock[6:-3] AS separator, count(*) AS n_uses
FROM (SELECT unnest([open, close]) AS clock FROM museum_hours) JOIN readable_clocks USING (clock)
GROUP BY ALL
