SELECT requisitionid, event_name, min(happened_at) AS first_at, max(happened_at) AS last_at
FROM case_steps
GROUP BY requisitionid, event_name
