WITH longest AS (
    SELECT museum_id, day, o.minute AS opens, c.minute AS closes
    FROM clean_museum_hours h
    JOIN readable_clocks o ON o.clock = h.open
    JOIN readable_clocks c ON c.clock = h.close
    QUALIFY closes - opens = max(closes - opens) OVER ()
)
SELECT name, state, round((closes - opens) / 60, 6) AS hr_open, day,
       (TIME '00:00' + to_minutes(opens))::VARCHAR AS open_time,
       (TIME '00:00' + to_minutes(closes))::VARCHAR AS close_time
FROM longest JOIN museum USING (museum_id)
