SELECT * FROM artwork ORDER BY ALL NULLS LAST LIMIT 10
