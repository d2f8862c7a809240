SELECT museum_id, day, minutes_wrapped,
       rank() OVER (ORDER BY minutes_wrapped DESC NULLS LAST) AS rnk
FROM timed_hours
