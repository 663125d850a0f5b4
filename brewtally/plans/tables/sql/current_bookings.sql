SELECT * EXCLUDE (is_first), @time(reservation_day) AS booked_at FROM reservation_versions
QUALIFY seq = max(seq) OVER (PARTITION BY event_id, member_id)
