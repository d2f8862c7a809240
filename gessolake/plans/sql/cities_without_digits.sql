SELECT name AS museum_name, city FROM museum WHERE NOT regexp_matches(city, '[0-9]')
