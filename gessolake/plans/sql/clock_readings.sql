SELECT clock, count(*) AS n_uses, minute,
       (TIME '00:00' + to_minutes(minute))::VARCHAR AS time_of_day
FROM (SELECT unnest([open, close]) AS clock FROM museum_hours)
LEFT JOIN readable_clocks USING (clock)
GROUP BY clock, minute
