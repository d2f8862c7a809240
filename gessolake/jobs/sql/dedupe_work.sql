SELECT * FROM clean_artwork
