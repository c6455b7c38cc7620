SELECT line_id, eventid,
       timezone('UTC', CASE WHEN timezone('Europe/Oslo', by_old) <> wall AND timezone('Europe/Oslo', by_new) = wall
                            THEN by_new ELSE by_old END) AS happened_at,
       try_cast(requisitionid AS UBIGINT)::DECIMAL(20, 0) AS requisitionid,
       eventcategory,
       try_cast(tokenid AS UBIGINT)::DECIMAL(20, 0) AS tokenid,
       info, machine, status,
       try_cast(username AS UBIGINT)::DECIMAL(20, 0) AS username,
       workstation
FROM (
    SELECT *,
           CASE WHEN contains(eventtime, ':') THEN try_cast(trim(eventdate) || ' ' || trim(eventtime) AS TIMESTAMP)
                ELSE try_cast(trim(eventdate) AS TIMESTAMP) + to_microseconds(try_cast(eventtime AS BIGINT) // 1000)
           END AS wall,
           timezone('Europe/Oslo', wall - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS by_old,
           timezone('Europe/Oslo', wall) AS by_new
    FROM site_feed ANTI JOIN feed_quarantine USING (line_id)
)
