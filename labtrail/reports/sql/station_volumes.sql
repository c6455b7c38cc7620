SELECT eventcategory, date_trunc('month', eventdate)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT requisitionid) AS cases, count(DISTINCT tokenid) AS tokens
FROM lab_events
WHERE eventdate IS NOT NULL
GROUP BY eventcategory, ROLLUP (month_start)
