SELECT DISTINCT country, state, city FROM museum
