SELECT * FROM museum WHERE museum_id NOT IN (SELECT museum_id FROM artwork)
