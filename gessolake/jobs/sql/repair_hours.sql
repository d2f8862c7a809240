SELECT * FROM clean_museum_hours
