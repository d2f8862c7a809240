SELECT * FROM work_subject WHERE trim(subject, ' ') <> ''
