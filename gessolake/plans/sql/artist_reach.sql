SELECT artist_id,
    (SELECT count(*) FROM clean_artwork w WHERE w.artist_id = a.artist_id) AS n_works,
    (SELECT count(*) FROM clean_artwork w WHERE w.artist_id = a.artist_id AND museum_id IS NULL)
        AS n_undisplayed,
    (SELECT count(DISTINCT museum_id) FROM clean_artwork w WHERE w.artist_id = a.artist_id)
        AS n_museums,
    (SELECT string_agg(DISTINCT country, ', ' ORDER BY country)
     FROM clean_artwork w JOIN museum USING (museum_id)
     WHERE w.artist_id = a.artist_id) AS countries,
    (SELECT max(sale_price) FROM clean_artwork w JOIN clean_product_size USING (work_id)
     WHERE w.artist_id = a.artist_id) AS top_price
FROM (SELECT DISTINCT artist_id FROM artist WHERE artist_id IS NOT NULL) a
