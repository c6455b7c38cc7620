SELECT variant, count(*) AS cases, count(*) / sum(count(*)) OVER () AS share, avg(span_hours) AS mean_span_hours
FROM (
    SELECT string_agg(event_name, '>' ORDER BY first_at, event_name) AS variant,
           date_diff('microsecond', min(first_at), max(last_at)) / 3.6e9 AS span_hours
    FROM case_visits
    GROUP BY requisitionid
)
GROUP BY variant
