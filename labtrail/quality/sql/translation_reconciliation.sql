WITH met AS (
    SELECT event_name::INTEGER AS event_name, timed_events.*
    FROM timed_events JOIN activity_codes ON CASE event_name
        WHEN 20 THEN eventid = 'AO' OR (eventid = 'ERF' AND eventcategory = '2')
        WHEN 30 THEN eventcategory = '934' AND eventid = 'RE' AND info IN ('MAKRO', 'NYMAKRO')
        WHEN 31 THEN eventid = 'ARCH' AND regexp_matches(info, '[^\s\v]+ [^\s\v]+ \d+ RESTMAT')
        WHEN 32 THEN eventid = 'DELA'
        WHEN 40 THEN eventcategory = 'FREM' AND eventid = 'START'
        WHEN 41 THEN eventcategory = 'DEKAL'
        WHEN 50 THEN eventcategory IN ('STØP', 'IN_ATEK2_HBE') AND status = 'STØP'
        WHEN 51 THEN eventcategory IN ('STØP', 'IN_ATEK2_HBE') AND status <> 'STØP' AND eventid IN ('START', 'STOP')
        WHEN 59 THEN eventcategory = 'KOORD' AND eventid = 'STOP'
        WHEN 60 THEN eventcategory = 'SECT' AND eventid = 'STOP'
        WHEN 70 THEN eventcategory = 'FARG' AND status = 'IN-TTHIST'
        WHEN 71 THEN eventcategory = 'FARG' AND status = 'FARGE'
        WHEN 72 THEN eventcategory = 'FARG' AND status IN ('IN_DAKO_HBE', 'IN_BENCH')
        WHEN 80 THEN eventid IN ('PAT_DAN', 'PAT_EAN')
        WHEN 81 THEN eventid IN ('PAT_DAN', 'PAT_EAN')
        WHEN 85 THEN eventcategory = 'SKAN'
    END
),
fates AS (
    SELECT event_name,
           CASE event_name
               WHEN 30 THEN info = 'NYMAKRO' AND (requisitionid IS NULL OR username IS NULL)
               WHEN 60 THEN happened_at IS NULL OR coalesce(route, 'skip') = 'skip'
           END AS is_dropped,
           event_name IN (31, 32, 40, 51, 59, 80, 81) AND row_number() OVER (
               PARTITION BY event_name, if(event_name = 59, NULL, requisitionid),
                            if(event_name IN (31, 32), username, NULL), if(event_name IN (40, 51, 59), tokenid, NULL),
                            CASE event_name WHEN 51 THEN eventid WHEN 81 THEN info END) > 1 AS is_superseded
    FROM met LEFT JOIN sectioning_pace USING (username)
)
SELECT codes.event_name::INTEGER AS event_name, count(fates.event_name) AS picked,
       count(*) FILTER (is_dropped) AS dropped, count(*) FILTER (is_superseded) AS superseded,
       picked - dropped - superseded AS used, coalesce(any_value(logged), 0) AS events
FROM activity_codes AS codes
LEFT JOIN fates USING (event_name)
LEFT JOIN (SELECT event_name, count(*) AS logged FROM event_log GROUP BY ALL) USING (event_name)
GROUP BY codes.event_name
