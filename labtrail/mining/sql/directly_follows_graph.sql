SELECT from_name, to_name, count(*) AS transitions, count(DISTINCT requisitionid) AS cases, avg(gap_s) AS mean_gap_s
FROM case_transitions
GROUP BY from_name, to_name
