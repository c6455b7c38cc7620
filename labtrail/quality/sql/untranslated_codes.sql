SELECT eventid, eventcategory, count(*) FILTER (known IS NOT TRUE) AS untranslated, count(*) AS row_count
FROM (
    SELECT *,
           eventid IN ('AO', 'DELA', 'PAT_DAN', 'PAT_EAN')
           OR (eventid = 'ARCH' AND regexp_matches(info, '[^\s\v]+ [^\s\v]+ \d+ RESTMAT'))
           OR CASE WHEN eventcategory IN ('DEKAL', 'SKAN') THEN true
                   WHEN eventcategory = '2' THEN eventid = 'ERF'
                   WHEN eventcategory = '934' THEN eventid = 'RE' AND info IN ('MAKRO', 'NYMAKRO')
                   WHEN eventcategory = 'FREM' THEN eventid = 'START'
                   WHEN eventcategory IN ('KOORD', 'SECT') THEN eventid = 'STOP'
                   WHEN eventcategory = 'FARG' THEN status IN ('IN-TTHIST', 'FARGE', 'IN_DAKO_HBE', 'IN_BENCH')
                   WHEN eventcategory IN ('STØP', 'IN_ATEK2_HBE')
                       THEN status = 'STØP' OR (status IS NOT NULL AND eventid IN ('START', 'STOP'))
              END AS known
    FROM lab_events
)
GROUP BY eventid, eventcategory
HAVING untranslated > 0
