WITH finished AS (
    SELECT *, timezone('Europe/Oslo', timezone('UTC', accessioned_at)) AS wall_clock,
           row_number() OVER (ORDER BY turnaround_hours) AS place, count(*) OVER () AS n
    FROM case_turnaround WHERE turnaround_hours IS NOT NULL
),
judged AS (
    SELECT *, turnaround_hours > (SELECT turnaround_hours FROM finished WHERE place = (9 * n + 9) // 10) AS slow
    FROM finished
),
seen AS (
    SELECT DISTINCT requisitionid, event_name FROM event_log JOIN finished USING (requisitionid)
    WHERE event_name IN (32, 41, 50, 51, 71, 72) AND happened_at <= assigned_at
),
activity_sets AS (
    WITH RECURSIVE grown(requisitionid, activities, highest) AS (
        SELECT requisitionid, NULL::VARCHAR, 0 FROM finished
        UNION ALL
        SELECT requisitionid, concat_ws(',', activities, event_name), event_name
        FROM grown JOIN seen USING (requisitionid) WHERE event_name > highest
    )
    SELECT * FROM grown
),
described AS (
    SELECT specimen_type, requester, lower(trim(priority, ' ')) AS priority, isodow(wall_clock)::INTEGER AS weekday,
           month(wall_clock)::INTEGER AS month_no, activities, slow, turnaround_hours
    FROM judged JOIN activity_sets USING (requisitionid) LEFT JOIN requisitions USING (requisitionid)
),
sets AS (
    SELECT specimen_type, requester, priority, weekday, month_no, activities,
           count(*) AS cases, count(*) FILTER (slow) AS slow_cases, avg(turnaround_hours) AS mean_hours,
           bit_count(grouping(specimen_type, requester, priority, weekday, month_no)) AS left_out
    FROM described
    GROUP BY activities, CUBE (specimen_type, requester, priority, weekday, month_no)
)
SELECT * EXCLUDE (left_out), slow_cases / cases / (SELECT nullif(avg(slow::INTEGER), 0) FROM judged) AS lift
FROM sets
WHERE 100 * cases >= (SELECT count(*) FROM finished)
  AND (left_out < 5 OR activities IS NOT NULL)
  AND left_out = 5 - list_count([specimen_type, requester, priority, weekday::VARCHAR, month_no::VARCHAR])
