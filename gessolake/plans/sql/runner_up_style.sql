SELECT style, count(*) AS no_of_paintings FROM clean_artwork WHERE style IS NOT NULL GROUP BY style
QUALIFY dense_rank() OVER (ORDER BY no_of_paintings DESC) = 2
