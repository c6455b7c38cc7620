SELECT *,
       if(mean_gap_us >= 30000000 AND mean_gap_us < 900000000, 2 * mean_gap_us, mean_gap_us) AS threshold_us,
       CASE WHEN department = 'SNMOLP' THEN 'skip'
            WHEN threshold_us < 30000000 THEN 'quick'
            WHEN department IN ('SNHIST', 'SNHISTSTOR') THEN 'open'
            ELSE 'closed' END AS route
FROM (
    SELECT username, count(*) AS stops,
           date_diff('microsecond', min(happened_at), max(happened_at)) // (count(*) - 1) AS mean_gap_us,
           first(status ORDER BY happened_at, tokenid NULLS FIRST, status NULLS FIRST) AS department
    FROM sectioning_stops
    GROUP BY username
    HAVING count(*) >= 2
)
