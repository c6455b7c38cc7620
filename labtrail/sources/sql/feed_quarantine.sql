SELECT line_id, field, CASE WHEN text = '' THEN 'missing' ELSE 'invalid' END AS reason, raw_value
FROM (
    SELECT *, trim(coalesce(raw_value, ''), ' ') AS text
    FROM site_feed UNPIVOT INCLUDE NULLS (raw_value FOR field IN (eventdate, eventtime, requisitionid, tokenid,
    username))
)
WHERE CASE
    WHEN text = '' THEN field IN ('tokenid', 'username')
    WHEN field = 'eventdate' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
        AND try_cast(text AS DATE) >= DATE '1900-01-01'
    WHEN field = 'eventtime' THEN regexp_full_match(text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                               OR regexp_full_match(text, '\d+') AND try_cast(text AS UBIGINT) < 86400000000000
    ELSE regexp_full_match(text, '\d+') AND try_cast(text AS UBIGINT) IS NOT NULL
END IS NOT TRUE
