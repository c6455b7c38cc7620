SELECT username, shift_no, min(happened_at) AS first_at, max(happened_at) AS last_at, count(*) AS bookings,
       count(DISTINCT date_trunc('minute', happened_at)) AS busy_minutes,
       date_diff('microsecond', first_at, last_at) / 3.6e9 AS hours
FROM (
    SELECT *, count(*) FILTER (happened_at > before + INTERVAL 6 HOUR)
              OVER (PARTITION BY username ORDER BY happened_at) AS shift_no
    FROM (
        SELECT username, happened_at, lag(happened_at) OVER (PARTITION BY username ORDER BY happened_at) AS before
        FROM timed_events
        WHERE username IS NOT NULL AND happened_at IS NOT NULL
    )
)
GROUP BY username, shift_no
