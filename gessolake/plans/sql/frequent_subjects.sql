SELECT subject, count(*) AS cnt FROM clean_work_subject GROUP BY ALL HAVING cnt > 1000
