SELECT username, session_no, min(happened_at) AS started_at, max(happened_at) AS stopped_at,
       count(*) AS stops, count(requisitionid) AS items
FROM (
    SELECT *, count(*) FILTER (gap_us > threshold_us) OVER (PARTITION BY username ORDER BY happened_at) AS session_no
    FROM (
        SELECT *, date_diff('microsecond', lag(happened_at) OVER career, happened_at) AS gap_us
        FROM sectioning_stops JOIN sectioning_pace USING (username)
        WHERE route IN ('open', 'closed')
        WINDOW career AS (PARTITION BY username ORDER BY happened_at)
    )
)
GROUP BY username, session_no
