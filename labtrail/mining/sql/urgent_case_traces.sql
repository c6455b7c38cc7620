SELECT requisitionid, row_number() OVER trace AS seq_no, event_name, event_type, happened_at, token_id, username,
       date_diff('microsecond', first_value(happened_at) OVER trace, happened_at) / 1e6 AS elapsed_s
FROM event_log JOIN requisitions USING (requisitionid)
WHERE lower(trim(priority, ' ')) = 'urgent' AND happened_at IS NOT NULL
WINDOW trace AS (
    PARTITION BY requisitionid ORDER BY happened_at, event_name, event_type, token_id NULLS FIRST, username NULLS FIRST
)
