SELECT requisitionid, happened_at, username, 'A' AS type FROM accessioning_opened_start
UNION ALL
SELECT requisitionid, happened_at, username, 'B' FROM timed_events WHERE eventid = 'AO'
UNION ALL
SELECT requisitionid, happened_at, username, 'C' FROM timed_events WHERE eventid = 'ERF' AND eventcategory = '2'
