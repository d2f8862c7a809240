SELECT work_id, name, url
FROM (SELECT DISTINCT work_id, name FROM artwork)
JOIN (SELECT DISTINCT work_id, url FROM image_link WHERE url IS NOT NULL) USING (work_id)
