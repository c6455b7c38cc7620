SELECT * FROM accessioning_end
UNION ALL SELECT * FROM accessioning_opened_start
UNION ALL SELECT * FROM accessioning_manual_start
