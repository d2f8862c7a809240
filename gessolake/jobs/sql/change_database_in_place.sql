WITH steps(step_no, step) AS (
    VALUES (0, 'raw'), (1, 'dedupe_work'), (2, 'dedupe_product_size'), (3, 'dedupe_subject'),
           (4, 'dedupe_image_link'), (5, 'repair_hours'), (6, 'delete_marked_up_offers')
), works AS (
    SELECT step_no, work_id FROM steps, artwork WHERE step_no < 1
    UNION ALL SELECT step_no, work_id FROM steps, clean_artwork WHERE step_no >= 1
), offers AS (
    SELECT step_no, o.* FROM steps, product_size o WHERE step_no < 2
    UNION ALL SELECT step_no, o.* FROM steps, clean_product_size o
    WHERE step_no >= 2 AND (step_no < 6 OR (sale_price > regular_price) IS NOT TRUE)
), tags AS (
    SELECT step_no, t.* FROM steps, work_subject t WHERE step_no < 3
    UNION ALL SELECT step_no, t.* FROM steps, clean_work_subject t WHERE step_no >= 3
), answers(step_no, question, item, n) AS (
    SELECT step_no, 'rows', table_name, CASE
        WHEN table_name = 'artwork' THEN (SELECT count(*) FROM works WHERE step_no = s.step_no)
        WHEN table_name = 'product_size'
            THEN (SELECT count(*) FROM offers WHERE step_no = s.step_no)
        WHEN table_name = 'work_subject' THEN (SELECT count(*) FROM tags WHERE step_no = s.step_no)
        WHEN table_name = 'image_link' AND step_no >= 4 THEN (SELECT count(*) FROM clean_image_link)
        WHEN table_name = 'museum_hours' AND step_no >= 5
            THEN (SELECT count(*) FROM clean_museum_hours)
        ELSE n_rows END
    FROM steps s, stored_row_counts
    UNION ALL
    SELECT step_no, 'marked_up', NULL, count(work_id) FILTER (sale_price > regular_price)
    FROM steps LEFT JOIN offers USING (step_no) GROUP BY step_no
    UNION ALL
    SELECT step_no, 'subjects', subject, count(*)
    FROM works JOIN tags USING (step_no, work_id) GROUP BY step_no, subject
    QUALIFY rank() OVER (PARTITION BY step_no ORDER BY count(*) DESC) <= 10
)
SELECT step_no, step, question, item, n FROM steps JOIN answers USING (step_no)
