SELECT * REPLACE (requisitionid AS token_id) FROM event_log
UNION ALL
SELECT * FROM event_log WHERE event_name = 81
