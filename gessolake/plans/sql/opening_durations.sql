SELECT * FROM timed_hours
