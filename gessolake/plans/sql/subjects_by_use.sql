SELECT subject, count(*) AS cnt FROM clean_work_subject
GROUP BY ALL ORDER BY cnt DESC, subject NULLS FIRST
