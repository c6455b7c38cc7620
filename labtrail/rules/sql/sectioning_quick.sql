SELECT 60 AS event_name, 1 AS event_type, happened_at,
       requisitionid, tokenid AS token_id, 2 AS token_type, 2 AS revision,
       username, workstation, lab AS lab_ref
FROM sectioning_stops JOIN sectioning_pace USING (username)
WHERE route = 'quick'
