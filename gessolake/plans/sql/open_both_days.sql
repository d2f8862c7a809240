WITH sundays AS (FROM clean_museum_hours WHERE upper(day) = 'SUNDAY')
SELECT DISTINCT museum_id, name, city, day
FROM clean_museum_hours SEMI JOIN sundays USING (museum_id) JOIN museum USING (museum_id)
WHERE upper(day) = 'MONDAY'
