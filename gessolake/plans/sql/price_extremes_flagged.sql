WITH ends AS (
    SELECT *, sale_price = max(sale_price) OVER () AS is_highest FROM clean_product_size
    QUALIFY is_highest OR sale_price = min(sale_price) OVER ()
)
SELECT full_name, sale_price, w.name AS painting_name, m.name AS museum_name, city AS museum_city,
       label AS canvas_label, if(is_highest, 'EXPENSIVE', 'INEXPENSIVE') AS cost_flag
FROM ends JOIN clean_artwork w USING (work_id) JOIN artist USING (artist_id)
JOIN museum m USING (museum_id) JOIN canvas_size USING (size_id)
