WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY subject) AS own
    FROM clean_work_subject WHERE work_id IS NOT NULL AND subject IS NOT NULL
)
SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS n_works,
       count(*) * (SELECT count(DISTINCT work_id) FROM tags) / (a.own * b.own) AS lift
FROM tags a JOIN tags b ON a.work_id = b.work_id AND a.subject < b.subject
GROUP BY a.subject, b.subject, a.own, b.own
