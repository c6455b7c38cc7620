SELECT t.*, s.route, s.started_at, s.stopped_at, s.previous_stop, s.next_stop,
       to_seconds(i.item_seconds * s.items) AS typical
FROM sectioning_stops t
JOIN sectioning_neighbours s ON s.username = t.username AND t.happened_at BETWEEN s.started_at AND s.stopped_at
LEFT JOIN sectioning_item_time i ON i.username = t.username
