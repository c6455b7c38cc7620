SELECT machine, min(happened_at) AS first_at, max(happened_at) AS last_at, count(*) AS row_count,
       count(DISTINCT tokenid) AS blocks, count(DISTINCT requisitionid) AS cases
FROM (
    SELECT *, count(*) FILTER (happened_at > before + INTERVAL 10 MINUTE)
              OVER (PARTITION BY machine ORDER BY happened_at) AS run
    FROM (
        SELECT *, lag(happened_at) OVER (PARTITION BY machine ORDER BY happened_at) AS before
        FROM timed_events
        WHERE eventcategory = 'FREM' AND eventid = 'START' AND machine IS NOT NULL AND happened_at IS NOT NULL
    )
)
GROUP BY machine, run
