SELECT 20 AS event_name, 2 AS event_type, happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, workstation, NULL::INTEGER AS lab_ref
FROM timed_events
WHERE eventid = 'AO' OR (eventid = 'ERF' AND eventcategory = '2')
