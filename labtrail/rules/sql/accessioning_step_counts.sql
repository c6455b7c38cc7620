SELECT 'events' AS step, count(*) AS row_count FROM lab_events
UNION ALL SELECT 'access', count(*) FROM case_access
UNION ALL SELECT 'ends', count(*) FROM accessioning_end
UNION ALL SELECT 'abc', count(*) FROM accessioning_timeline WHERE type <> 'D'
UNION ALL SELECT 'abcd', count(*) FROM accessioning_timeline
UNION ALL SELECT 'starts', count(*) FROM accessioning_timeline WHERE type IN ('A', 'D')
UNION ALL SELECT 'log', count(*) FROM accessioning_log
