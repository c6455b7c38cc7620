WITH RECURSIVE descent AS (
    SELECT tokenid, tokenid AS root_tokenid, token_type AS root_type, 0 AS depth
    FROM specimen_tokens
    WHERE parent_tokenid IS NULL OR parent_tokenid NOT IN (SELECT tokenid FROM specimen_tokens)
    UNION ALL
    SELECT child.tokenid, root_tokenid, root_type, depth + 1
    FROM descent JOIN specimen_tokens child ON child.parent_tokenid = descent.tokenid
)
SELECT tokenid, root_tokenid, root_type, depth, depth IS NULL AS looped
FROM specimen_tokens LEFT JOIN descent USING (tokenid)
