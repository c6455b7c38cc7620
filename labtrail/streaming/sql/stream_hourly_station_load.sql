SELECT date_trunc('hour', happened_at) AS hour_start, eventcategory, count(*) AS events,
       count(*) FILTER (eventid = 'START') AS starts, count(*) FILTER (eventid = 'STOP') AS stops
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM timed_events)
WHERE happened_at IS NOT NULL
GROUP BY ALL
