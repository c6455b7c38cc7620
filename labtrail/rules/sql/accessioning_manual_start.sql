SELECT 20 AS event_name, 1 AS event_type, before AS happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, NULL::VARCHAR AS workstation, NULL::INTEGER AS lab_ref
FROM (
    SELECT *, lag(happened_at) OVER (PARTITION BY username ORDER BY happened_at, type, requisitionid NULLS FIRST)
           AS before
    FROM accessioning_entries
    WHERE username IS NOT NULL AND happened_at IS NOT NULL
)
WHERE type = 'C' AND before IS NOT NULL
