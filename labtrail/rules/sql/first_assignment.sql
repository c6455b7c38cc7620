SELECT 80 AS event_name, 0 AS event_type, happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, NULL::VARCHAR AS workstation, NULL::INTEGER AS lab_ref
FROM timed_events
WHERE eventid IN ('PAT_DAN', 'PAT_EAN')
QUALIFY row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at NULLS LAST, username NULLS FIRST) = 1
