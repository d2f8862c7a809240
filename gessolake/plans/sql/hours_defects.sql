SELECT museum_id, day, open, close, defect FROM (
    SELECT *, 'repeated_day' AS defect FROM timed_hours
    QUALIFY count(*) OVER (PARTITION BY museum_id, day) > 1
    UNION ALL SELECT *, 'bad_day' FROM timed_hours
    WHERE (lower(day) SIMILAR TO '(sun|mon|tues|wednes|thurs|fri|satur)day') IS NOT TRUE
    UNION ALL SELECT *, 'bad_clock' FROM timed_hours WHERE open_minute ISNULL OR close_minute ISNULL
    UNION ALL SELECT *, 'closes_first' FROM timed_hours WHERE close_minute <= open_minute
    UNION ALL SELECT *, 'unknown_museum' FROM timed_hours ANTI JOIN museum USING (museum_id)
)
