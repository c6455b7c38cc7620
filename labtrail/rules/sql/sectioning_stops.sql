SELECT *,
       CASE status WHEN 'SNIMM' THEN 2 WHEN 'SNNYRE' THEN 3 WHEN 'SNNEVRO' THEN 4 WHEN 'SNMOLP' THEN 5 ELSE 0 END AS lab
FROM timed_events
WHERE eventcategory = 'SECT' AND eventid = 'STOP' AND username IS NOT NULL AND happened_at IS NOT NULL
