SELECT attendance, pickup_flag, count(*) AS row_count, attendance * (pickup_flag + 1) AS points
FROM reservation_table GROUP BY attendance, pickup_flag
