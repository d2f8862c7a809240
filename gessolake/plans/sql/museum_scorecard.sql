SELECT *, rank() OVER (ORDER BY n_works DESC) AS rnk FROM (
    SELECT museum_id, count(w.museum_id) AS n_works, count(DISTINCT artist_id) AS n_artists,
        count(DISTINCT style) AS n_styles,
        (SELECT style FROM clean_artwork s WHERE s.museum_id = m.museum_id AND style IS NOT NULL
         GROUP BY style ORDER BY count(*) DESC, style LIMIT 1) AS top_style,
        (SELECT count(DISTINCT lower(day)) FROM museum_hours h WHERE h.museum_id = m.museum_id
         AND lower(day) SIMILAR TO '(sun|mon|tues|wednes|thurs|fri|satur)day') AS days_open
    FROM single_museums m LEFT JOIN clean_artwork w USING (museum_id)
    GROUP BY m.museum_id
)
