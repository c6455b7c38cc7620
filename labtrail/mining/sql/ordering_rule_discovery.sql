WITH placed AS (
    SELECT requisitionid, event_name AS trigger_name,
           row_number() OVER (PARTITION BY requisitionid ORDER BY happened_at, event_name) AS place
    FROM case_steps
),
surrounded AS (
    SELECT *,
           max(if(trigger_name = target_name, place, NULL)) OVER (per_target ORDER BY place) AS target_before,
           min(if(trigger_name = target_name, place, NULL)) OVER (per_target ORDER BY place DESC) AS target_after,
           lag(place) OVER per_pair AS trigger_before, lead(place) OVER per_pair AS trigger_after
    FROM placed, (SELECT DISTINCT trigger_name AS target_name FROM placed)
    WINDOW per_target AS (PARTITION BY requisitionid, target_name),
           per_pair AS (PARTITION BY requisitionid, target_name, trigger_name ORDER BY place)
),
per_case AS (
    SELECT template, trigger_name, target_name, count(*) AS activations,
           count(*) FILTER (CASE template
               WHEN 'responded_existence' THEN coalesce(target_before, target_after) IS NOT NULL
               WHEN 'response' THEN target_after IS NOT NULL
               WHEN 'alternate_response' THEN target_after <= coalesce(trigger_after, target_after)
               WHEN 'chain_response' THEN target_after = place + 1
               WHEN 'precedence' THEN target_before IS NOT NULL
               WHEN 'alternate_precedence' THEN target_before > coalesce(trigger_before, 0)
               WHEN 'chain_precedence' THEN target_before = place - 1
           END) AS fulfilled
    FROM surrounded,
         (VALUES ('responded_existence'), ('response'), ('alternate_response'), ('chain_response'),
                 ('precedence'), ('alternate_precedence'), ('chain_precedence')) AS templates(template)
    WHERE trigger_name <> target_name
    GROUP BY template, trigger_name, target_name, requisitionid
)
SELECT *, cases_held / cases AS confidence, cases_held / cases >= 0.9 AS accepted
FROM (
    SELECT template, trigger_name, target_name, sum(activations)::BIGINT AS activations,
           sum(fulfilled)::BIGINT AS fulfilled, count(*) AS cases,
           count(*) FILTER (fulfilled = activations) AS cases_held
    FROM per_case
    GROUP BY ALL
)
