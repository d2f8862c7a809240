SELECT country, city, count(*) AS n_museums,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM museum WHERE country IS NOT NULL GROUP BY country, city
