SELECT tokenid, e.requisitionid AS booked_on, t.requisitionid AS belongs_to,
       count(*) AS row_count, min(happened_at) AS first_at, max(happened_at) AS last_at
FROM timed_events e JOIN specimen_tokens t USING (tokenid)
WHERE t.requisitionid IS NOT NULL AND e.requisitionid IS DISTINCT FROM t.requisitionid
GROUP BY ALL
