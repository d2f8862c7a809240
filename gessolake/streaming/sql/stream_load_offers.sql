SELECT line_id, status, f[1]::BIGINT AS work_id, f[2]::BIGINT AS size_id,
       f[3]::DECIMAL(18, 2) AS sale_price, f[4]::DECIMAL(18, 2) AS regular_price
FROM (SELECT *, if(status = 'loaded', fields, NULL) AS f FROM checked_lines)
WHERE table_name = 'product_size' AND status <> 'header'
