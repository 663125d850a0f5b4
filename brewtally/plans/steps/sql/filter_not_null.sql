SELECT seq, origin, event_id, start_time FROM checked_sessions
