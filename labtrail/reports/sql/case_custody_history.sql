WITH entries AS (
    SELECT requisitionid, happened_at, eventid = 'SIGN' AS signs, info AS recipient,
           row_number() OVER in_order AS place,
           signs OR lag(signs, 1, true) OVER in_order OR info IS DISTINCT FROM lag(info) OVER in_order AS changes
    FROM timed_events
    WHERE eventid IN ('PAT_DAN', 'PAT_EAN', 'SIGN') AND requisitionid IS NOT NULL AND happened_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY requisitionid ORDER BY happened_at, eventid = 'SIGN', info NULLS FIRST)
),
spans AS (
    SELECT *, lead(happened_at) OVER in_order AS held_until, lead(signs) OVER in_order AS then_signed
    FROM entries
    WHERE changes
    WINDOW in_order AS (PARTITION BY requisitionid ORDER BY place)
)
SELECT requisitionid, row_number() OVER (PARTITION BY requisitionid ORDER BY place) AS period_no, recipient,
       happened_at AS held_from, held_until,
       CASE WHEN then_signed THEN 'signed' WHEN NOT then_signed THEN 'passed' ELSE 'open' END AS outcome,
       date_diff('microsecond', happened_at, held_until) / 3.6e9 AS hours
FROM spans
WHERE NOT signs
