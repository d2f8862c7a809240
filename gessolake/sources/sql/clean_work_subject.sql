SELECT DISTINCT work_id, subject FROM work_subject
