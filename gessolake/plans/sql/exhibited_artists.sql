SELECT * FROM artist WHERE artist_id IN (SELECT artist_id FROM artwork WHERE museum_id IS NOT NULL)
