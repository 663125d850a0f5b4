SELECT seq, origin, event_id FROM checked_reservations
