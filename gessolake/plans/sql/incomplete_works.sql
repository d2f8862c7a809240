SELECT * FROM (
    SELECT DISTINCT work_id,
        EXISTS (FROM image_link i WHERE i.work_id = w.work_id AND url <> '') AS has_image,
        EXISTS (FROM work_subject s WHERE s.work_id = w.work_id AND subject <> '') AS has_subject,
        EXISTS (FROM product_size p WHERE p.work_id = w.work_id AND sale_price NOTNULL) AS has_price
    FROM artwork w WHERE work_id IS NOT NULL
)
WHERE NOT (has_image AND has_subject AND has_price)
