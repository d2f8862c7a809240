SELECT * FROM museum_hours saturday
WHERE day = 'Saturday'
  AND EXISTS (FROM museum_hours h WHERE h.museum_id = saturday.museum_id AND h.day = 'Sunday')
