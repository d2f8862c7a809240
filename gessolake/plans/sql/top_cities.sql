SELECT country, city, count(*) AS n_museums, rank() OVER (ORDER BY n_museums DESC) AS rnk
FROM museum WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country, city QUALIFY rnk <= 10
