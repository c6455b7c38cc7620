SELECT * FROM event_log
WHERE happened_at IS NOT NULL
ORDER BY happened_at, event_name, event_type, requisitionid NULLS FIRST, token_id NULLS FIRST,
         username NULLS FIRST, workstation NULLS FIRST, lab_ref NULLS FIRST
LIMIT 20
