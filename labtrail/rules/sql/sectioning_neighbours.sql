SELECT s.*, p.route, earlier.stopped_at AS previous_stop, later.stopped_at AS next_stop,
       CASE p.route WHEN 'open' THEN date_diff('microsecond', earlier.stopped_at, s.stopped_at)
                    ELSE date_diff('microsecond', s.started_at, later.started_at)
       END / (nullif(s.items, 0) * 1000000) AS seconds_per_item
FROM sectioning_sessions s
JOIN sectioning_pace p ON p.username = s.username
LEFT JOIN sectioning_sessions earlier ON earlier.username = s.username AND earlier.session_no = s.session_no - 1
LEFT JOIN sectioning_sessions later ON later.username = s.username AND later.session_no = s.session_no + 1
