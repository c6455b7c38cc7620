SELECT eventcategory, date_diff('microsecond', lag(happened_at) OVER item, happened_at) / 1e6 AS gap_s
FROM timed_events
WHERE tokenid IS NOT NULL AND eventcategory IS NOT NULL AND happened_at IS NOT NULL
WINDOW item AS (PARTITION BY tokenid ORDER BY happened_at, eventcategory)
QUALIFY lag(eventcategory) OVER item <> eventcategory
