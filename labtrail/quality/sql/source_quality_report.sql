SELECT source, column_name, sum(copies)::BIGINT AS row_count,
       sum(if(value IS NULL, copies, 0))::BIGINT AS "nulls",
       sum(if(value = '', copies, 0))::BIGINT AS empties,
       sum(if(value LIKE ' %' OR value LIKE '% ', copies, 0))::BIGINT AS padded,
       count(value) AS distinct_values,
       max(if(value IS NULL, 0, copies)) AS top_count
FROM (
    SELECT 'events' AS source, column_name, value, count(*) AS copies
    FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM lab_events)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    GROUP BY ALL
    UNION ALL
    SELECT 'access', column_name, value, count(*)
    FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM case_access)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    GROUP BY ALL
)
GROUP BY source, column_name
