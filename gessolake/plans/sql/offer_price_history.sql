SELECT change_id, work_id, size_id, sale_price,
       lag(if(change_type = 'upsert', sale_price, NULL)) OVER offer AS previous_sale_price,
       changed_at AS valid_from, lead(changed_at) OVER offer AS valid_to
FROM usable_changes
WINDOW offer AS (PARTITION BY work_id, size_id ORDER BY changed_at, change_id)
QUALIFY change_type = 'upsert'
