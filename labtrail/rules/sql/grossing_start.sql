SELECT 30 AS event_name, 1 AS event_type, happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, NULL::VARCHAR AS workstation, 0 AS lab_ref
FROM timed_access a
WHERE EXISTS (
    SELECT 1 FROM grossing_end g
    WHERE g.requisitionid = a.requisitionid AND g.username = a.username AND a.happened_at < g.happened_at
)
QUALIFY row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at, username) = 1
