SELECT subject, count(*) AS cnt, CASE
    WHEN rank() OVER (ORDER BY cnt DESC) <= 10 THEN 'Most Popular'
    WHEN rank() OVER (ORDER BY cnt DESC) > count(*) OVER () - 10 THEN 'Least Popular'
END AS remarks
FROM clean_work_subject WHERE subject IS NOT NULL GROUP BY subject QUALIFY remarks IS NOT NULL
