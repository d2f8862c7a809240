SELECT change_id, work_id, size_id, sale_price, regular_price, changed_at,
       name AS painting_name, museum_id
FROM usable_changes LEFT JOIN clean_artwork USING (work_id)
WHERE change_type = 'upsert' AND sale_price::DECIMAL(38, 2) * 2 < regular_price
