SELECT file_name, table_name, count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status IN ('malformed', 'bad_value')) AS n_rejected
FROM checked_lines GROUP BY file_name, table_name
