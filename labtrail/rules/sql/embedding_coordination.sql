SELECT 59 AS event_name, 0 AS event_type, happened_at,
       requisitionid, tokenid AS token_id, 2 AS token_type, 2 AS revision,
       username, workstation, 0 AS lab_ref
FROM timed_events
WHERE eventcategory = 'KOORD' AND eventid = 'STOP'
QUALIFY row_number() OVER (
    PARTITION BY tokenid
    ORDER BY happened_at DESC NULLS LAST, requisitionid DESC NULLS LAST, username DESC NULLS LAST,
             workstation DESC NULLS LAST
) = 1
