SELECT later.requisitionid, rule_id,
       CASE WHEN earlier.first_at IS NULL THEN 'missing'
            WHEN later.first_at < earlier.first_at THEN 'order'
            WHEN later.first_at > earlier.first_at + to_hours(max_wait_hours) THEN 'overdue' END AS violation,
       earlier.first_at AS earlier_at, later.first_at AS later_at
FROM activity_rules
JOIN case_visits later ON later.event_name = later_name
LEFT JOIN case_visits earlier ON earlier.event_name = earlier_name AND earlier.requisitionid = later.requisitionid
WHERE violation IS NOT NULL
