SELECT * FROM current_sessions
