SELECT requisitionid, count(*) OVER whole AS row_count, min(happened_at) OVER whole AS first_at,
       happened_at AS last_at, eventcategory AS last_category, eventid AS last_eventid
FROM timed_events
WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL
WINDOW whole AS (PARTITION BY requisitionid)
QUALIFY row_number() OVER (whole ORDER BY happened_at DESC, eventcategory DESC NULLS LAST, eventid DESC NULLS LAST) = 1
