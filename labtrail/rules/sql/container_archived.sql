SELECT 31 AS event_name, 0 AS event_type, max(happened_at) AS happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, NULL::VARCHAR AS workstation, NULL::INTEGER AS lab_ref
FROM timed_events
WHERE eventid = 'ARCH' AND regexp_matches(info, '[^\s\v]+ [^\s\v]+ \d+ RESTMAT')
GROUP BY requisitionid, username
