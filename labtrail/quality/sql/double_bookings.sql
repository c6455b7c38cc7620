SELECT requisitionid, tokenid, eventcategory, eventid, happened_at,
       count(*) AS row_count, min(username) AS lowest_user, max(username) AS highest_user
FROM timed_events
WHERE requisitionid IS NOT NULL AND username IS NOT NULL AND happened_at IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT username) > 1
