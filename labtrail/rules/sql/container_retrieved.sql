SELECT 32 AS event_name, 0 AS event_type, min(happened_at) AS happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, NULL::VARCHAR AS workstation, NULL::INTEGER AS lab_ref
FROM timed_events
WHERE eventid = 'DELA'
GROUP BY requisitionid, username
