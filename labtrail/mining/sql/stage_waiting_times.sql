SELECT from_name, to_name, count(*) AS pairs, count(*) FILTER (gap < 0) AS overlapping, avg(wait) AS mean_wait_s,
       list_sort(list(wait), 'ASC', 'NULLS LAST')[ceil(0.5 * count(wait))::BIGINT] AS median_wait_s,
       list_sort(list(wait), 'ASC', 'NULLS LAST')[ceil(0.9 * count(wait))::BIGINT] AS p90_wait_s
FROM (
    SELECT lag(event_name) OVER item AS from_name, event_name AS to_name,
           date_diff('microsecond', lag(ended_at) OVER item, started_at) / 1e6 AS gap, greatest(gap, 0) AS wait
    FROM activity_instances
    WHERE duration_s IS NOT NULL
    WINDOW item AS (PARTITION BY requisitionid, token_id ORDER BY ended_at, event_name)
)
WHERE from_name IS NOT NULL
GROUP BY from_name, to_name
