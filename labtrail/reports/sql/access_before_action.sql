SELECT e.requisitionid, e.username, e.eventid, e.happened_at, max(a.happened_at) AS opened_at,
       date_diff('microsecond', max(a.happened_at), e.happened_at) / 1e6 AS hands_on_s
FROM timed_events e
LEFT JOIN timed_access a ON a.requisitionid = e.requisitionid AND a.username = e.username
    AND a.happened_at < e.happened_at
WHERE e.eventid IN ('AO', 'RE', 'SIGN') AND e.requisitionid IS NOT NULL AND e.username IS NOT NULL
  AND e.happened_at IS NOT NULL
GROUP BY e.requisitionid, e.username, e.eventid, e.happened_at
