WITH week AS (
    SELECT ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']
               [slot // 24 + 1] AS day,
           (slot % 24)::INTEGER AS hour_of_day, slot * 60 AS minute
    FROM range(168) AS slots(slot)
),
spans AS (
    SELECT museum_id, week.minute + open_minute AS opens, minutes_wrapped
    FROM timed_hours h JOIN week ON lower(h.day) = lower(week.day) AND hour_of_day = 0
),
covered AS (
    SELECT DISTINCT day, hour_of_day, museum_id
    FROM week LEFT JOIN spans ON (minute - opens + 10080) % 10080 < minutes_wrapped
)
SELECT day, hour_of_day, count(museum_id) AS n_museums, coalesce(sum(n), 0)::BIGINT AS n_works
FROM covered
LEFT JOIN (SELECT museum_id, count(*) AS n FROM clean_artwork GROUP BY ALL) USING (museum_id)
GROUP BY day, hour_of_day
