SELECT i.event_name, activity, count(*) AS instances, count(duration_s) AS timed, avg(duration_s) AS mean_s,
       list_sort(list(duration_s), 'ASC', 'NULLS LAST')[ceil(0.5 * count(duration_s))::BIGINT] AS median_s,
       list_sort(list(duration_s), 'ASC', 'NULLS LAST')[ceil(0.9 * count(duration_s))::BIGINT] AS p90_s,
       max(duration_s) AS max_s
FROM activity_instances i LEFT JOIN activity_codes c ON c.event_name = i.event_name
GROUP BY i.event_name, activity
