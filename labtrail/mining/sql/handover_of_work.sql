SELECT from_user, username AS to_user, count(*) AS handovers, count(DISTINCT requisitionid) AS cases
FROM (
    SELECT *, lag(username) OVER (PARTITION BY requisitionid ORDER BY happened_at, event_name, username) AS from_user
    FROM case_steps
    WHERE username IS NOT NULL
)
WHERE from_user <> username
GROUP BY ALL
