SELECT requisitionid, username,
       strftime(TIMESTAMP '2000-01-01' + since_midnight, '%H:%M:%S') AS clock,
       eventdate::TIMESTAMP + since_midnight AS local_at
FROM (
    SELECT *, CASE WHEN eventtime BETWEEN 0 AND 86399999999999 THEN to_seconds(eventtime // 1000000000) END
           AS since_midnight
    FROM case_access
)
