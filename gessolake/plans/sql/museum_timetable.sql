SELECT h.*, name, city FROM clean_museum_hours h JOIN single_museums USING (museum_id)
