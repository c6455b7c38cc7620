SELECT token_type, from_name, to_name, count(*) AS transitions, count(DISTINCT token_id) AS objects,
       avg(gap_s) AS mean_gap_s
FROM (
    SELECT token_type, token_id, lag(event_name) OVER item AS from_name, event_name AS to_name,
           date_diff('microsecond', lag(happened_at) OVER item, happened_at) / 1e6 AS gap_s
    FROM (
        SELECT DISTINCT token_type, token_id, happened_at, event_name
        FROM event_log
        WHERE event_type IN (0, 2) AND token_id IS NOT NULL AND happened_at IS NOT NULL
    )
    WINDOW item AS (PARTITION BY token_type, token_id ORDER BY happened_at, event_name)
)
WHERE from_name IS NOT NULL
GROUP BY token_type, from_name, to_name
