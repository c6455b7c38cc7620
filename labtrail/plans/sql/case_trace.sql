SELECT * FROM event_log
WHERE requisitionid = (SELECT min(requisitionid) FROM lab_events WHERE eventid = 'PAT_DAN')
ORDER BY happened_at NULLS FIRST
