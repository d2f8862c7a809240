WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY museum_id) AS n
    FROM (SELECT DISTINCT museum_id, artist_id FROM artwork WHERE artist_id IS NOT NULL)
    QUALIFY n >= 5
)
SELECT a.museum_id AS museum_a, b.museum_id AS museum_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM shown a JOIN shown b ON a.artist_id = b.artist_id AND a.museum_id < b.museum_id
GROUP BY a.museum_id, b.museum_id, a.n, b.n HAVING similarity >= 0.5
