SELECT *, CASE WHEN assigned_at >= accessioned_at THEN date_diff('microsecond', accessioned_at, assigned_at) / 3.6e9 END
          AS turnaround_hours
FROM (
    SELECT requisitionid,
           min(happened_at) FILTER (eventid = 'AO' OR (eventid = 'ERF' AND eventcategory = '2')) AS accessioned_at,
           min(happened_at) FILTER (eventcategory = '934' AND eventid = 'RE' AND info = 'MAKRO') AS grossed_at,
           min(happened_at) FILTER (eventcategory = 'SECT' AND eventid = 'STOP') AS sectioned_at,
           min(happened_at) FILTER (eventcategory = 'SKAN') AS scanned_at,
           min(happened_at) FILTER (eventid IN ('PAT_DAN', 'PAT_EAN')) AS assigned_at
    FROM timed_events
    WHERE requisitionid IS NOT NULL
    GROUP BY requisitionid
)
WHERE accessioned_at IS NOT NULL
