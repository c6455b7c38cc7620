WITH sizes AS (SELECT requisitionid, count(*) AS events FROM event_log WHERE requisitionid IS NOT NULL GROUP BY ALL),
     requests AS (
         SELECT 1 AS request_no, min(requisitionid) AS wanted FROM sizes
         UNION ALL SELECT 2, max(requisitionid) FROM sizes
         UNION ALL SELECT 3, first(requisitionid ORDER BY events DESC, requisitionid) FROM sizes
     )
SELECT request_no, event_log.* FROM requests JOIN event_log ON requisitionid = wanted
ORDER BY request_no, happened_at NULLS FIRST
