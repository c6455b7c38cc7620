SELECT specimen_type, lower(trim(priority, ' ')) AS priority,
       count(*) AS cases, count(turnaround_hours) AS finished, avg(turnaround_hours) AS mean_hours,
       list_sort(list(turnaround_hours), 'ASC', 'NULLS LAST')[ceil(0.5 * count(turnaround_hours))::BIGINT]
           AS median_hours,
       list_sort(list(turnaround_hours), 'ASC', 'NULLS LAST')[ceil(0.9 * count(turnaround_hours))::BIGINT] AS p90_hours
FROM case_turnaround LEFT JOIN requisitions USING (requisitionid)
GROUP BY 1, 2
