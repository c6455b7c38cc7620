SELECT event_name, event_type, count(*) AS events,
       count(*) - count(happened_at) AS no_time, count(*) - count(requisitionid) AS no_case,
       count(*) - count(token_id) AS no_token, count(*) - count(username) AS no_user,
       count(requisitionid) FILTER (requisitionid NOT IN (SELECT requisitionid FROM requisitions)) AS unregistered,
       count(*) - count(DISTINCT (happened_at, requisitionid, token_id, token_type, username, workstation, lab_ref))
           AS surplus_copies
FROM event_log
GROUP BY event_name, event_type
