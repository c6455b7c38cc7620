SELECT source, timezone('UTC', loaded_at)::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (delay IS NULL) AS untimed, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       max(delay) AS max_delay_s
FROM (
    SELECT 'events' AS source, loaded_at, (epoch_us(loaded_at) - epoch_us(happened_at)) / 1e6 AS delay FROM timed_events
    UNION ALL
    SELECT 'access', loaded_at, (epoch_us(loaded_at) - epoch_us(happened_at)) / 1e6 FROM timed_access
)
GROUP BY ALL
