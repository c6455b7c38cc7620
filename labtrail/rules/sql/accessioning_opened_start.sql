SELECT 20 AS event_name, 1 AS event_type, happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, NULL::VARCHAR AS workstation, NULL::INTEGER AS lab_ref
FROM timed_access a
WHERE EXISTS (
    SELECT 1 FROM timed_events e
    WHERE e.eventid = 'AO' AND e.requisitionid = a.requisitionid AND a.happened_at < e.happened_at
)
QUALIFY row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at, username NULLS FIRST) = 1
