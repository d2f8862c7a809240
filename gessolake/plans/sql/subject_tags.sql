SELECT * FROM work_subject
