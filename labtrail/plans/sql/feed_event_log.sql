WITH lab_events AS (
    SELECT typed.* EXCLUDE (happened_at), try_cast(trim(sent.eventdate) AS DATE) AS eventdate,
           if(contains(sent.eventtime, ':'), epoch_ns(try_cast(trim(sent.eventtime) AS TIME)),
              try_cast(sent.eventtime AS BIGINT)) AS eventtime
    FROM feed_ingest typed JOIN site_feed sent USING (line_id)
), case_access AS (SELECT * FROM lab_events WHERE false)
SELECT * FROM ({{event_log}})
