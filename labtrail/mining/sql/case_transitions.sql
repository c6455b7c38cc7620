SELECT requisitionid, lag(event_name, 1, 0) OVER trace AS from_name, event_name AS to_name, happened_at,
       date_diff('microsecond', lag(happened_at) OVER trace, happened_at) / 1e6 AS gap_s
FROM case_steps
WINDOW trace AS (PARTITION BY requisitionid ORDER BY happened_at, event_name)
UNION ALL
SELECT requisitionid, last(event_name ORDER BY happened_at, event_name), 99, NULL, NULL
FROM case_steps
GROUP BY requisitionid
