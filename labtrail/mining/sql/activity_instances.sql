SELECT *, CASE WHEN ended_at >= started_at THEN date_diff('microsecond', started_at, ended_at) / 1e6 END AS duration_s
FROM (
    SELECT requisitionid, token_id, event_name,
           count(*) FILTER (event_type = 1) AS starts, count(*) FILTER (event_type = 2) AS ends,
           min(happened_at) FILTER (event_type = 1) AS started_at, max(happened_at) FILTER (event_type = 2) AS ended_at
    FROM event_log
    WHERE event_type IN (1, 2) AND requisitionid IS NOT NULL AND token_id IS NOT NULL AND happened_at IS NOT NULL
    GROUP BY ALL
)
