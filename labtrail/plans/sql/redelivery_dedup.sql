SELECT eventid, eventdate, eventtime, requisitionid, eventcategory, tokenid,
       info, machine, status, username, workstation,
       timezone('UTC', min(loaded_at)) AS first_loaded_at, timezone('UTC', max(loaded_at)) AS last_loaded_at,
       count(*) AS deliveries
FROM lab_events
GROUP BY ALL
