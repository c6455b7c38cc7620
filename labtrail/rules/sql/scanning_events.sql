SELECT 85 AS event_name, unnest([1, 2]) AS event_type,
       unnest([happened_at - INTERVAL 30 MINUTE, happened_at]) AS happened_at,
       requisitionid, tokenid AS token_id, 3 AS token_type, 2 AS revision,
       username, workstation, 0 AS lab_ref
FROM timed_events
WHERE eventcategory = 'SKAN'
