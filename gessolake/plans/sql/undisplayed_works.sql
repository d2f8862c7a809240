SELECT name AS paintings FROM artwork WHERE museum_id IS NULL
