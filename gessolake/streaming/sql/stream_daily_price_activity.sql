SELECT changed_at::DATE AS change_date, size_id, count(*) AS n_changes,
       count(*) FILTER (change_type = 'delete') AS n_deletes,
       count(*) FILTER (change_type = 'upsert' AND sale_price > regular_price) AS n_marked_up,
       count(*) FILTER (change_type = 'upsert' AND sale_price::DECIMAL(38, 2) * 2 < regular_price)
           AS n_deep_discount,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late
FROM usable_changes GROUP BY change_date, size_id
