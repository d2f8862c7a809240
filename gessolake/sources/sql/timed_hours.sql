SELECT h.*, o.minute AS open_minute, c.minute AS close_minute, c.minute - o.minute AS minutes_open,
       (c.minute - o.minute + 1440) % 1440 AS minutes_wrapped
FROM museum_hours h
LEFT JOIN readable_clocks o ON o.clock = h.open
LEFT JOIN readable_clocks c ON c.clock = h.close
