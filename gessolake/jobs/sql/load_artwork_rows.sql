SELECT line_id, status, f[1]::BIGINT AS work_id, f[2] AS name, f[3]::BIGINT AS artist_id,
       f[4] AS style, f[5]::BIGINT AS museum_id
FROM (SELECT *, if(status = 'loaded', fields, NULL) AS f FROM checked_lines)
WHERE table_name = 'artwork' AND status <> 'header'
