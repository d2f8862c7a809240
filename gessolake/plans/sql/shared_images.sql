SELECT url, count(DISTINCT work_id) AS n_works
FROM image_link WHERE url <> '' GROUP BY url HAVING n_works > 1
