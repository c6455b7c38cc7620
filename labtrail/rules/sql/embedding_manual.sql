SELECT 50 AS event_name, if(eventid = 'START', 1, 2) AS event_type, happened_at,
       requisitionid, tokenid AS token_id, 2 AS token_type, 2 AS revision,
       username, workstation, 0 AS lab_ref
FROM timed_events
WHERE eventcategory IN ('STØP', 'IN_ATEK2_HBE') AND status = 'STØP'
