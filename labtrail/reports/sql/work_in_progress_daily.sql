WITH stays AS (
    SELECT timezone('Europe/Oslo', timezone('UTC', accessioned_at))::DATE AS came,
           timezone('Europe/Oslo', timezone('UTC', assigned_at))::DATE AS went
    FROM case_turnaround
    WHERE (assigned_at < accessioned_at) IS NOT TRUE
)
SELECT work_date,
       (SELECT count(*) FROM stays WHERE came = work_date) AS accessioned,
       (SELECT count(*) FROM stays WHERE went = work_date) AS assigned,
       (SELECT count(*) FROM stays WHERE came <= work_date AND (went IS NULL OR went > work_date)) AS open_cases
FROM (
    SELECT unnest(generate_series(min(came), max(coalesce(went, came)), INTERVAL 1 DAY))::DATE AS work_date FROM stays
)
