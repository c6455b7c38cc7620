-- A wall time takes the offset that held three hours earlier, unless that would put it past a change of
-- the clocks and the offset after the change fits. Skipped and repeated times so keep the earlier offset.
SELECT * EXCLUDE (wall, by_old, by_new),
       timezone('UTC', CASE WHEN timezone('Europe/Oslo', by_old) <> wall AND timezone('Europe/Oslo', by_new) = wall
                            THEN by_new ELSE by_old END) AS happened_at
FROM (
    SELECT *,
           CASE WHEN eventtime BETWEEN 0 AND 86399999999999
                THEN eventdate::TIMESTAMP + to_microseconds(eventtime // 1000) END AS wall,
           timezone('Europe/Oslo', wall - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS by_old,
           timezone('Europe/Oslo', wall) AS by_new
    FROM case_access
)
