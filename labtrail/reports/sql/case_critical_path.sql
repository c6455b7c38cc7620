WITH RECURSIVE finished AS (SELECT * FROM case_turnaround WHERE turnaround_hours IS NOT NULL),
counted_ends AS (
    SELECT requisitionid, stage_no, token_id, min(happened_at) AS reached_at
    FROM (
        SELECT requisitionid, token_id, happened_at,
               CASE WHEN event_name = 30 THEN 1 WHEN event_name = 40 THEN 2 WHEN event_name IN (50, 51) THEN 3
                    WHEN event_name IN (70, 71, 72) THEN 5 WHEN event_name = 85 THEN 6 END AS stage_no
        FROM event_log WHERE event_type = 2
        UNION ALL
        SELECT requisitionid, tokenid, happened_at, 4
        FROM timed_events WHERE eventcategory = 'SECT' AND eventid = 'STOP'
    ) JOIN finished USING (requisitionid)
    WHERE happened_at BETWEEN accessioned_at AND assigned_at
    GROUP BY ALL
),
last_slides AS (
    SELECT requisitionid, first(token_id ORDER BY reached_at DESC, token_id) AS slide_id
    FROM counted_ends WHERE stage_no = 6 AND token_id IS NOT NULL GROUP BY ALL
),
climb(slide_id, tokenid) AS (
    SELECT slide_id, parent_tokenid FROM last_slides JOIN specimen_tokens ON tokenid = slide_id
    UNION
    SELECT slide_id, parent_tokenid FROM climb JOIN specimen_tokens USING (tokenid) WHERE token_type IS DISTINCT FROM 2
),
paths AS (
    SELECT * FROM finished LEFT JOIN last_slides USING (requisitionid) LEFT JOIN (
        SELECT slide_id, tokenid AS block_id FROM climb JOIN specimen_tokens USING (tokenid)
        WHERE token_type = 2 AND tokenid <> slide_id
    ) USING (slide_id)
),
reached AS (
    SELECT requisitionid, stage_no, slide_id, block_id, reached_at, accessioned_at
    FROM paths JOIN counted_ends USING (requisitionid)
    WHERE stage_no = 1 OR (stage_no IN (2, 3, 4) AND token_id = block_id)
                       OR (stage_no IN (5, 6) AND token_id = slide_id)
    UNION ALL
    SELECT requisitionid, 7, slide_id, block_id, assigned_at, accessioned_at FROM paths
)
SELECT * EXCLUDE (accessioned_at),
       greatest(date_diff('microsecond', greatest(accessioned_at, max(reached_at) OVER lower_stages), reached_at), 0)
           / 3.6e9 AS hours
FROM reached
WINDOW lower_stages AS (PARTITION BY requisitionid ORDER BY stage_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
