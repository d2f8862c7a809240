WITH rarest AS (
    SELECT size_id, count(DISTINCT work_id) AS no_of_paintings
    FROM product_size SEMI JOIN artwork USING (work_id) SEMI JOIN canvas_size USING (size_id)
    GROUP BY size_id QUALIFY dense_rank() OVER (ORDER BY no_of_paintings) <= 3
)
SELECT size_id, label, no_of_paintings FROM rarest JOIN canvas_size USING (size_id)
