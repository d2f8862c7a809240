SELECT style, count(*) AS no_of_paintings, count(*) OVER () AS n_styles,
       count(*) / sum(count(*)) OVER () AS share
FROM clean_artwork WHERE style IS NOT NULL GROUP BY style
