WITH repaired_events AS (
    SELECT DISTINCT upper(trim(eventid, ' ')) AS eventid, station AS eventcategory, eventdate, eventtime,
           coalesce(t.requisitionid, e.requisitionid) AS requisitionid, tokenid, machine, username, workstation,
           if(station = '934', upper(trim(info, ' ')), info) AS info,
           if(station = 'FREM', lower(status), upper(trim(status, ' '))) AS status
    FROM (SELECT *, upper(trim(eventcategory, ' ')) AS station FROM lab_events) e
    LEFT JOIN specimen_tokens t USING (tokenid)
)
SELECT * FROM (WITH lab_events AS (SELECT * FROM repaired_events) SELECT * FROM ({{event_log}}))
