SELECT * FROM event_log WHERE event_type IN (0, 2) AND requisitionid IS NOT NULL AND happened_at IS NOT NULL
