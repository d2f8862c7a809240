SELECT full_name AS artist, count(DISTINCT [country]) AS no_of_countries
FROM clean_artwork JOIN artist USING (artist_id) JOIN museum USING (museum_id)
GROUP BY full_name HAVING no_of_countries > 1 ORDER BY no_of_countries DESC
