WITH ends AS (
    FROM clean_product_size
    QUALIFY sale_price IS NOT DISTINCT FROM max(sale_price) OVER ()
         OR sale_price IS NOT DISTINCT FROM first(sale_price) OVER (ORDER BY sale_price NULLS FIRST)
)
SELECT w.name AS painting, sale_price, full_name AS artist, m.name AS museum, city, label AS canvas
FROM ends JOIN clean_artwork w USING (work_id) JOIN artist USING (artist_id)
JOIN museum m USING (museum_id) JOIN canvas_size USING (size_id)
