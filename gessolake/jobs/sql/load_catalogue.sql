SELECT table_name, count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       sum(if(status = 'loaded', len(fields) - list_count(fields), 0))::BIGINT AS n_null_fields
FROM table_layouts LEFT JOIN checked_lines USING (table_name)
GROUP BY table_name
