SELECT slide_id, parent_tokenid, stained_at, max(cut.happened_at) AS cut_at,
       date_diff('microsecond', max(cut.happened_at), stained_at) / 1e6 AS wait_s
FROM (
    SELECT tokenid AS slide_id, parent_tokenid, min(happened_at) AS stained_at
    FROM specimen_tokens JOIN timed_events USING (tokenid)
    WHERE token_type = 3 AND eventcategory = 'FARG' AND eventid = 'STOP' AND happened_at IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN timed_events cut
    ON cut.tokenid = parent_tokenid AND cut.eventcategory = 'SECT' AND cut.eventid = 'STOP'
        AND cut.happened_at <= stained_at
GROUP BY slide_id, parent_tokenid, stained_at
