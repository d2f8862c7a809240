SELECT * FROM image_link
QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY url NULLS FIRST) = 1
