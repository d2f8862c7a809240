WITH winners AS (
    SELECT DISTINCT ON (work_id, size_id) * FROM usable_changes
    ORDER BY changed_at DESC, change_id DESC
)
SELECT work_id, size_id, sale_price, regular_price, change_id, changed_at
FROM winners WHERE change_type = 'upsert'
