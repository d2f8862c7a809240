SELECT work_id, w.name AS title, full_name, m.name AS museum_name, city
FROM clean_artwork w JOIN single_artists USING (artist_id) JOIN single_museums m USING (museum_id)
