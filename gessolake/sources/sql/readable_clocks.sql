SELECT clock, ((hh % 12 + if(half = 'PM', 12, 0)) * 60 + mm)::INTEGER AS minute
FROM (
    SELECT DISTINCT clock, try_cast(clock[1:2] AS INTEGER) AS hh,
           try_cast(clock[4:5] AS INTEGER) AS mm, upper(clock[-2:]) AS half
    FROM (SELECT unnest([open, close]) AS clock FROM museum_hours)
    WHERE regexp_matches(clock, '^[0-9][0-9]:[0-5][0-9]')
)
WHERE (half = 'AM' AND hh <= 12) OR (half = 'PM' AND hh BETWEEN 1 AND 23)
