SELECT DISTINCT * FROM offer_change
WHERE work_id IS NOT NULL AND size_id IS NOT NULL AND changed_at IS NOT NULL
  AND change_type IN ('upsert', 'delete')
