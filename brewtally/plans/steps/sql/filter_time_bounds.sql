SELECT seq, start_at FROM reservation_table
WHERE start_at >= '2025-09-01' AND start_at < '2025-12-01'
