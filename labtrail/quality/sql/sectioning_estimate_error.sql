SELECT username, route, count(*) AS blocks,
       avg(date_diff('microsecond', recorded, estimated) / 1e6) AS mean_error_s,
       avg(abs(date_diff('microsecond', recorded, estimated)) / 1e6) AS mean_abs_error_s
FROM (
    SELECT username, token_id AS tokenid, min(happened_at) AS estimated
    FROM (
        SELECT * FROM sectioning_open_start
        UNION ALL SELECT * FROM sectioning_closed_start
        UNION ALL SELECT * FROM sectioning_quick
    )
    WHERE event_type = 1
    GROUP BY ALL
)
JOIN (
    SELECT username, tokenid, min(happened_at) AS recorded
    FROM timed_events
    WHERE eventcategory = 'SECT' AND eventid = 'START' AND happened_at IS NOT NULL
    GROUP BY ALL
) USING (username, tokenid)
JOIN sectioning_pace USING (username)
GROUP BY username, route
