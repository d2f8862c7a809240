SELECT count(*) AS n_rows, count(work_id) AS with_work_id, count(name) AS with_name,
       count(artist_id) AS with_artist_id, count(style) AS with_style,
       count(museum_id) AS with_museum_id
FROM artwork
