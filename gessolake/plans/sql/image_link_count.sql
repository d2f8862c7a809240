SELECT count(*) AS n_rows FROM clean_image_link
