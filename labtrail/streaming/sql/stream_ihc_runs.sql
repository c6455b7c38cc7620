WITH ihc AS (
    SELECT * FROM timed_events
    WHERE eventcategory = 'FARG' AND status IN ('IN_DAKO_HBE', 'IN_BENCH') AND tokenid IS NOT NULL
      AND happened_at IS NOT NULL
)
SELECT a.tokenid, a.happened_at AS started_at, min(z.happened_at) AS stopped_at,
       date_diff('microsecond', a.happened_at, min(z.happened_at)) / 1e6 AS duration_s
FROM ihc a
LEFT JOIN ihc z ON z.tokenid = a.tokenid AND z.eventid = 'STOP'
    AND z.happened_at > a.happened_at AND z.happened_at <= a.happened_at + INTERVAL 24 HOUR
WHERE a.eventid = 'START'
GROUP BY a.tokenid, a.happened_at
