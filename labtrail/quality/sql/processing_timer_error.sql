SELECT planned_minutes, count(*) AS blocks, count(overrun) AS stopped, avg(overrun) AS mean_overrun_s,
       max(overrun) AS max_overrun_s
FROM (
    SELECT date_diff('microsecond', r.started_at, r.ends_at) // 60000000 AS planned_minutes,
           date_diff('microsecond', r.ends_at, min(e.happened_at)) / 1e6 AS overrun
    FROM processing_runs r
    LEFT JOIN timed_events e ON e.requisitionid = r.requisitionid AND e.tokenid = r.tokenid
        AND e.eventcategory = 'FREM' AND e.eventid = 'STOP' AND e.happened_at >= r.started_at
    WHERE r.requisitionid IS NOT NULL AND r.tokenid IS NOT NULL AND r.ends_at IS NOT NULL
    GROUP BY r.requisitionid, r.tokenid, r.started_at, r.ends_at
)
GROUP BY planned_minutes
