SELECT * FROM accessioning_opened_start
