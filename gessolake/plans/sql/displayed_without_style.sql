SELECT * FROM artwork WHERE museum_id IS NOT NULL AND style IS NULL
