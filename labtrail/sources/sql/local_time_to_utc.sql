SELECT 'events' AS source, requisitionid, eventdate, eventtime, happened_at FROM timed_events
UNION ALL
SELECT 'access', requisitionid, eventdate, eventtime, happened_at FROM timed_access
