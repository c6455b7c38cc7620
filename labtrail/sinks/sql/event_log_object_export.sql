WITH kinds (token_type, kind) AS (VALUES (0, 'case'), (1, 'container'), (2, 'block'), (3, 'slide')),
timed AS (SELECT DISTINCT * FROM event_log JOIN kinds USING (token_type) WHERE happened_at IS NOT NULL),
items AS (SELECT *, kind || ':' || tokenid AS id FROM specimen_tokens JOIN kinds USING (token_type)),
relations AS (
    SELECT id AS source, 'case:' || requisitionid AS target, 'belongs to' AS role
    FROM items
    WHERE requisitionid IS NOT NULL
    UNION ALL
    SELECT child.id, parent.id, 'made from' FROM items child JOIN items parent ON child.parent_tokenid = parent.tokenid
)
SELECT ocel_id, split_part(ocel_id, ':', 1) AS ocel_type, count(*) FILTER (role = 'event') AS events,
       count(*) FILTER (role = 'belongs to') AS items, count(*) FILTER (role = 'made from') AS derived_items
FROM (
    SELECT 'case:' || requisitionid AS ocel_id, 'event' AS role FROM timed
    UNION ALL SELECT kind || ':' || token_id, 'event' FROM timed WHERE kind <> 'case'
    UNION ALL SELECT target, role FROM relations
    UNION ALL SELECT source, NULL FROM relations
)
WHERE ocel_id IS NOT NULL
GROUP BY ocel_id
