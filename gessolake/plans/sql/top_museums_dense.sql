WITH sizes AS (
    SELECT museum_id, count(*) AS n FROM clean_artwork WHERE museum_id IS NOT NULL GROUP BY ALL
),
largest AS (SELECT *, dense_rank() OVER (ORDER BY n DESC) AS rnk FROM sizes QUALIFY rnk <= 5)
SELECT museum_id, name, n AS no_of_paintings, rnk FROM largest JOIN museum USING (museum_id)
