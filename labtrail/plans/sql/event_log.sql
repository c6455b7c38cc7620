SELECT * FROM accessioning_log
UNION ALL SELECT * FROM grossing_start
UNION ALL SELECT * FROM grossing_end
UNION ALL SELECT * FROM container_archived
UNION ALL SELECT * FROM container_retrieved
UNION ALL SELECT * FROM processing_events
UNION ALL SELECT * FROM decalcification_events
UNION ALL SELECT * FROM embedding_manual
UNION ALL SELECT * FROM embedding_automatic
UNION ALL SELECT * FROM embedding_coordination
UNION ALL SELECT * FROM sectioning_open_start
UNION ALL SELECT * FROM sectioning_closed_start
UNION ALL SELECT * FROM sectioning_quick
UNION ALL SELECT * FROM staining_automatic
UNION ALL SELECT * FROM staining_manual
UNION ALL SELECT * FROM staining_ihc
UNION ALL SELECT * FROM scanning_events
UNION ALL SELECT * FROM first_assignment
UNION ALL SELECT * EXCLUDE (recipient) FROM recipient_assignments
