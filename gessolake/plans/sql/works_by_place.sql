SELECT ['city', 'state', 'country', 'all'][1 + bit_count(grouping(country, state, city))]
           AS place_level,
       country, state, city, count(DISTINCT m.museum_id) AS n_museums, count(w.museum_id) AS n_works
FROM single_museums m LEFT JOIN clean_artwork w USING (museum_id)
GROUP BY ROLLUP (country, state, city)
