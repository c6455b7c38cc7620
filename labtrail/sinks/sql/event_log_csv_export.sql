SELECT requisitionid::VARCHAR AS case_id, activity, if(event_type = 1, 'start', 'complete') AS lifecycle,
       strftime(happened_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS event_time,
       username::VARCHAR AS resource, token_id::VARCHAR AS item_id
FROM event_log JOIN activity_codes USING (event_name)
WHERE requisitionid IS NOT NULL AND happened_at IS NOT NULL
