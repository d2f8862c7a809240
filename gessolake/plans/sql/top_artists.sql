WITH leaders AS (
    SELECT artist_id, count(*) AS no_of_paints FROM clean_artwork GROUP BY artist_id
    QUALIFY rank() OVER (ORDER BY no_of_paints DESC) <= 5
)
SELECT artist_id, full_name, no_of_paints FROM leaders JOIN artist USING (artist_id)
