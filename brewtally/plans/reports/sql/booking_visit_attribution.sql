SELECT event_id, member_id, b.connected_id, booked_at, b.store_code AS session_store_code,
    ordered_at AS visit_at, o.store_code AS visit_store_code,
    date_diff('second', ordered_at, booked_at) AS seconds_since_visit
FROM current_bookings b LEFT JOIN clean_orders o ON o.connected_id = b.connected_id
    AND o.store_code IS NOT NULL AND ordered_at BETWEEN booked_at - INTERVAL 7 DAY AND booked_at
QUALIFY row_number() OVER (PARTITION BY event_id, member_id ORDER BY ordered_at DESC, o.seq DESC) = 1
