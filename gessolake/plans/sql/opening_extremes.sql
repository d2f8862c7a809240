SELECT museum_id, day, open, close, minutes_wrapped,
       minutes_wrapped = max(minutes_wrapped) OVER () AS is_longest
FROM timed_hours
QUALIFY is_longest OR minutes_wrapped = min(minutes_wrapped) OVER ()
