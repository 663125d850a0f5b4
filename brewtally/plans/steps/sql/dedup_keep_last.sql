SELECT event_id, member_id, seq, origin, attend_status FROM reservations
QUALIFY seq = max(seq) OVER (PARTITION BY event_id, member_id)
