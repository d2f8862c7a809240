WITH daily AS (
    SELECT museum_id, max(minutes_wrapped) AS minutes FROM timed_hours
    WHERE lower(day) SIMILAR TO '(sun|mon|tues|wednes|thurs|fri|satur)day'
    GROUP BY museum_id, lower(day)
)
SELECT museum_id, sum(minutes)::BIGINT AS minutes_per_week
FROM daily WHERE museum_id IS NOT NULL AND minutes IS NOT NULL GROUP BY museum_id
