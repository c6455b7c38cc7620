WITH departures AS (
    SELECT *, coalesce(assigned_at, (SELECT timezone('UTC', max(loaded_at)) FROM lab_events)) AS left_at
    FROM case_turnaround
), stays AS (
    SELECT lower(trim(priority, ' ')) AS priority, assigned_at IS NOT NULL AS finished,
           date_diff('microsecond', accessioned_at, left_at) // 86400000000 + 1 AS day_no
    FROM departures LEFT JOIN requisitions USING (requisitionid)
    WHERE left_at >= accessioned_at
), days AS (
    SELECT priority, day_no,
           (SELECT count(*) FROM stays s WHERE s.priority IS NOT DISTINCT FROM d.priority AND s.day_no >= d.day_no)
               AS at_risk,
           count(*) FILTER (finished) AS assigned, count(*) FILTER (NOT finished) AS censored
    FROM stays d
    GROUP BY priority, day_no
)
SELECT *, product(1 - assigned / at_risk) OVER (PARTITION BY priority ORDER BY day_no) AS still_waiting
FROM days
