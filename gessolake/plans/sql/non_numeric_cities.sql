SELECT name AS museum_name, city FROM museum
WHERE (trim(city, ' ') SIMILAR TO '[+-]?[$]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    IS NOT TRUE
