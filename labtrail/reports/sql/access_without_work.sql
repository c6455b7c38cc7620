SELECT username, count(*) AS accesses, count(DISTINCT requisitionid) AS cases_opened,
       count(*) FILTER (NOT worked) AS accesses_without_work,
       count(DISTINCT requisitionid) FILTER (NOT worked) AS cases_without_work
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM lab_events e WHERE e.username = a.username AND e.requisitionid = a.requisitionid
    ) AS worked
    FROM case_access a
    WHERE username IS NOT NULL AND requisitionid IS NOT NULL
)
GROUP BY username
