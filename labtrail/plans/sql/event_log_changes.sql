WITH earlier_events AS (SELECT * FROM lab_events WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
     earlier_access AS (SELECT * FROM case_access WHERE loaded_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'),
     earlier_log AS (
         WITH lab_events AS (SELECT * FROM earlier_events), case_access AS (SELECT * FROM earlier_access)
         SELECT * FROM ({{event_log}})
     )
SELECT * EXCLUDE (change), sum(change)::BIGINT AS copies_added
FROM (SELECT *, 1 AS change FROM ({{event_log}}) UNION ALL SELECT *, -1 FROM earlier_log)
GROUP BY ALL
HAVING copies_added <> 0
