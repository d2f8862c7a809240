SELECT * FROM clean_work_subject
