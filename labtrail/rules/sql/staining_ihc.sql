SELECT 72 AS event_name, if(eventid = 'START', 1, 2) AS event_type, happened_at,
       requisitionid, tokenid AS token_id, 3 AS token_type, 2 AS revision,
       username, workstation, 2 AS lab_ref
FROM timed_events
WHERE eventcategory = 'FARG' AND status IN ('IN_DAKO_HBE', 'IN_BENCH')
