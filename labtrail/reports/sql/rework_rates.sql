SELECT eventcategory, date_trunc('month', timezone('Europe/Oslo', timezone('UTC', first_at)))::DATE AS month_start,
       count(*) AS items, count(*) FILTER (passes >= 2) AS reworked, sum(passes - 1)::BIGINT AS extra_passes,
       avg(if(passes >= 2, 1, 0)) AS rework_rate
FROM (
    SELECT eventcategory, tokenid, count(DISTINCT happened_at) AS passes, min(happened_at) AS first_at
    FROM timed_events
    WHERE tokenid IS NOT NULL AND happened_at IS NOT NULL
      AND (eventcategory = 'SKAN' OR (eventcategory = 'FREM' AND eventid = 'START')
           OR (eventcategory IN ('KOORD', 'SECT') AND eventid = 'STOP'))
    GROUP BY ALL
)
GROUP BY ALL
