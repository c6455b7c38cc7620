SELECT 71 AS event_name, 2 AS event_type, happened_at,
       requisitionid, tokenid AS token_id, 3 AS token_type, 2 AS revision,
       username, workstation, 0 AS lab_ref
FROM timed_events
WHERE eventcategory = 'FARG' AND status = 'FARGE'
