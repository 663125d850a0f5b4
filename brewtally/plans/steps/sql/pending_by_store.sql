SELECT store_code, count(*) AS pending_count, sum(pickup_flag + 1)::BIGINT AS pending_points
FROM reservation_table
WHERE planned_attendance = 1 AND start_at >= '2025-09-01' AND start_at < '2025-12-01'
GROUP BY ALL
