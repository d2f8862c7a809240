SELECT work_id, string_agg(subject, ', ' ORDER BY subject) AS subjects, count(subject) AS n_subjects
FROM clean_work_subject WHERE work_id IS NOT NULL GROUP BY work_id
