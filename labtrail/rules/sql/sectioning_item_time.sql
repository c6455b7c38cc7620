SELECT username, route, sessions,
       least(round_even(coalesce(ascending[(len(ascending) + 1) // 2], 60), 0), 1800)::INTEGER AS item_seconds
FROM (
    SELECT username, route, count(*) AS sessions,
           list(seconds_per_item ORDER BY seconds_per_item) FILTER (seconds_per_item IS NOT NULL) AS ascending
    FROM sectioning_neighbours
    GROUP BY username, route
)
WHERE sessions >= 2
