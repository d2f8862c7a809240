SELECT * FROM single_museums
