SELECT museum_id, style, count(*) AS no_of_paintings FROM clean_artwork GROUP BY ALL
