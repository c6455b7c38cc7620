WITH RECURSIVE links AS (
    SELECT unnest([a.requisitionid, b.requisitionid]) AS here, unnest([b.requisitionid, a.requisitionid]) AS there
    FROM requisitions a JOIN requisitions b ON b.requisitionid = a.related_requisitionid
), reach AS (
    SELECT requisitionid AS origin, requisitionid FROM requisitions
    UNION
    SELECT origin, there FROM reach JOIN links ON here = requisitionid WHERE origin < there
)
SELECT requisitionid, min(origin) AS episode_id, count(*) OVER (PARTITION BY min(origin)) AS episode_size
FROM reach
GROUP BY requisitionid
