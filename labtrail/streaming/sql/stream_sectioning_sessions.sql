SELECT * EXCLUDE (session_no) FROM sectioning_sessions
