WITH split AS (
    SELECT *, [
        nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM import_line JOIN table_layouts USING (table_name)
)
SELECT line_id, table_name, file_name, fields, CASE
    WHEN line_no = 1 THEN 'header'
    WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        OR len(fields) <> len(kinds) THEN 'malformed'
    WHEN list_bool_or([
        fields[i] IS NOT NULL AND CASE kinds[i]
            WHEN 'id' THEN NOT regexp_full_match(fields[i], '-?[0-9]+')
                OR try_cast(fields[i] AS BIGINT) IS NULL
            WHEN 'price' THEN NOT regexp_full_match(fields[i], '-?[0-9]+([.][0-9][0-9]?)?')
                OR try_cast(fields[i] AS DECIMAL(18, 2)) IS NULL
            ELSE false
        END
        FOR i IN generate_series(1, len(kinds))
    ]) THEN 'bad_value'
    ELSE 'loaded'
END AS status
FROM split
