SELECT * FROM accessioning_end
UNION ALL SELECT * FROM decalcification_events
UNION ALL SELECT * FROM embedding_manual
UNION ALL SELECT * FROM staining_automatic
UNION ALL SELECT * FROM staining_manual
UNION ALL SELECT * FROM staining_ihc
UNION ALL SELECT * FROM scanning_events
