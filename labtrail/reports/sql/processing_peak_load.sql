WITH intervals AS (SELECT started_at, ends_at FROM processing_runs WHERE ends_at > started_at)
SELECT timezone('Europe/Oslo', timezone('UTC', moment))::DATE AS work_date, sum(started)::BIGINT AS started,
       max(running) AS peak_load, first(moment ORDER BY running DESC, moment) AS peak_at
FROM (
    SELECT moment, started, count(*) AS running
    FROM (SELECT started_at AS moment, count(*) AS started FROM intervals GROUP BY ALL)
    JOIN intervals ON started_at <= moment AND moment < ends_at
    GROUP BY ALL
)
GROUP BY ALL
