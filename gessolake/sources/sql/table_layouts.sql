SELECT * FROM (VALUES
    ('artist', ['id', 'text']),
    ('museum', ['id', 'text', 'text', 'text', 'text']),
    ('museum_hours', ['id', 'text', 'text', 'text']),
    ('canvas_size', ['id', 'text']),
    ('artwork', ['id', 'text', 'id', 'text', 'id']),
    ('product_size', ['id', 'id', 'price', 'price']),
    ('work_subject', ['id', 'text']),
    ('image_link', ['id', 'text'])
) AS layouts(table_name, kinds)
