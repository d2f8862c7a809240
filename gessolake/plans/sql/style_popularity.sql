WITH sizes AS (SELECT style, count(*) AS n FROM clean_artwork WHERE style IS NOT NULL GROUP BY ALL)
SELECT style, CASE
    WHEN rank() OVER (ORDER BY n DESC) <= 3 THEN 'Most Popular'
    WHEN rank() OVER (ORDER BY n DESC) > (SELECT count(*) FROM sizes) - 3 THEN 'Least Popular'
END AS remarks
FROM sizes QUALIFY remarks IS NOT NULL
