SELECT 30 AS event_name, 2 AS event_type, if(info = 'MAKRO', happened_at, last_entry) AS happened_at,
       requisitionid, requisitionid AS token_id, 0 AS token_type, 2 AS revision,
       username, workstation, 0 AS lab_ref
FROM (
    SELECT *, max(happened_at) OVER (PARTITION BY requisitionid, username) AS last_entry
    FROM timed_events
    WHERE eventcategory = '934'
)
WHERE eventid = 'RE' AND (info = 'MAKRO' OR (info = 'NYMAKRO' AND requisitionid IS NOT NULL AND username IS NOT NULL))
