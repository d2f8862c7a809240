SELECT * FROM artwork WHERE artist_id NOT IN (SELECT artist_id FROM artist)
