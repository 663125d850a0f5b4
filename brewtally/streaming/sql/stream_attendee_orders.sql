SELECT DISTINCT event_id, connected_id, store, start_at, order_id, ordered_at
FROM reservation_versions JOIN checked_orders USING (connected_id, store)
WHERE attendance = 1 AND meetup_type = '対面' AND len(bad_columns) = 0
    AND ordered_at BETWEEN start_at - INTERVAL 1 HOUR AND start_at + INTERVAL 2 HOUR
