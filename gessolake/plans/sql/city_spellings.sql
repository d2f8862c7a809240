SELECT city, count(*) AS n_museums,
    (trim(city, ' ') SIMILAR TO '[+-]?[$]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
        IS TRUE AS is_number
FROM museum GROUP BY city
