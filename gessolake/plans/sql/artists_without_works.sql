SELECT * FROM artist ANTI JOIN artwork USING (artist_id)
