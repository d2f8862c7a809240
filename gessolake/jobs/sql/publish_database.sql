SELECT w.*,
       (SELECT count(*) FROM clean_product_size o WHERE o.work_id = w.work_id) AS n_offers,
       (SELECT count(*) FROM clean_work_subject t WHERE t.work_id = w.work_id) AS n_subjects,
       url
FROM clean_artwork w LEFT JOIN clean_image_link USING (work_id)
