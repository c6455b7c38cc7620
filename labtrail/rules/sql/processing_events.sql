SELECT 40 AS event_name, unnest([1, 2]) AS event_type, unnest([started_at, ends_at]) AS happened_at,
       requisitionid, tokenid AS token_id, 2 AS token_type, 2 AS revision,
       username, workstation, 0 AS lab_ref
FROM processing_runs
