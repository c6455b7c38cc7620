SELECT * FROM accessioning_entries
UNION ALL
SELECT requisitionid, happened_at, username, 'D' FROM accessioning_manual_start
