SELECT 'reservation' AS feed, min(start_at) AS observed_at
FROM reservation_table WHERE planned_attendance = 1 AND start_at >= '2025-09-01'
