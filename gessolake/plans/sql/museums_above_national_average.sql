SELECT museum_id, country, count(*) AS n_works,
       avg(count(*)) OVER (PARTITION BY country) AS national_average
FROM clean_artwork JOIN (SELECT DISTINCT museum_id, country FROM museum) USING (museum_id)
WHERE country IS NOT NULL
GROUP BY museum_id, country QUALIFY n_works > national_average
