SELECT * FROM stored_row_counts
