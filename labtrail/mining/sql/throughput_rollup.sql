SELECT (grouping(month_start) + grouping(event_name) + grouping(lab_ref))::INTEGER AS rollup_level,
       month_start, event_name, lab_ref,
       count(*) AS events, count(DISTINCT requisitionid) AS cases, count(DISTINCT username) AS users
FROM (
    SELECT *, date_trunc('month', timezone('Europe/Oslo', timezone('UTC', happened_at)))::DATE AS month_start
    FROM event_log
    WHERE event_type IN (0, 2) AND happened_at IS NOT NULL
)
GROUP BY ROLLUP (month_start, event_name, lab_ref)
