SELECT * FROM clean_image_link
