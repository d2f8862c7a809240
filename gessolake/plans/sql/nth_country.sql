SELECT country, count(*) AS no_of_paintings
FROM clean_artwork JOIN museum USING (museum_id)
GROUP BY country QUALIFY rank() OVER (ORDER BY no_of_paintings DESC) = 5
