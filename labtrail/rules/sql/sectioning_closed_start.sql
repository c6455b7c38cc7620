SELECT 60 AS event_name, unnest([1, 2]) AS event_type, unnest([started_at, ends_at]) AS happened_at,
       requisitionid, tokenid AS token_id, 2 AS token_type, 2 AS revision,
       username, workstation, lab AS lab_ref
FROM (SELECT *, coalesce(next_stop, started_at + typical, stopped_at) AS ends_at FROM sectioning_stop_sessions)
WHERE route = 'closed'
