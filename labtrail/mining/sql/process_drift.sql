WITH shares AS (
    SELECT date_trunc('month', happened_at)::DATE AS month_start, from_name, to_name, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM case_transitions
    WHERE from_name <> 0 AND to_name <> 99
    GROUP BY month_start, from_name, to_name
)
SELECT month_start, sum(this.transitions)::BIGINT AS transitions,
       CASE WHEN count(earlier.share) > 0
            THEN sum(abs(coalesce(this.share, 0) - coalesce(earlier.share, 0))) / 2 END AS distance
FROM shares this
FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM shares) earlier
    USING (month_start, from_name, to_name)
GROUP BY month_start
HAVING count(this.share) > 0
