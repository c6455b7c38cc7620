SELECT a AS from_name, b AS to_name,
       coalesce(there.transitions, 0) AS forward_count, coalesce(back.transitions, 0) AS backward_count,
       ['unrelated', 'causes', 'follows', 'parallel'][1 + sign(forward_count) + 2 * sign(backward_count)] AS relation,
       if(a = b, forward_count / (forward_count + 1),
          (forward_count - backward_count) / (forward_count + backward_count + 1)) AS dependency
FROM (
    SELECT a, unnest(activities) AS b
    FROM (SELECT unnest(activities) AS a, activities
          FROM (SELECT list(DISTINCT from_name) AS activities FROM directly_follows_graph WHERE from_name <> 0))
)
LEFT JOIN directly_follows_graph there ON there.from_name = a AND there.to_name = b
LEFT JOIN directly_follows_graph back ON back.from_name = b AND back.to_name = a
