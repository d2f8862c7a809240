SELECT museum_id, name || ', ' || city || ', ' || country AS address FROM museum
