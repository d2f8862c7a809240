SELECT * FROM museum ANTI JOIN artwork USING (museum_id)
