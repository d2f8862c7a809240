SELECT name AS museum_name, city FROM museum WHERE regexp_matches(city, '[0-9]')
