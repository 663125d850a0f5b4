SELECT @month_of(start_at) AS month, store_code, sum(attendance)::BIGINT AS attendance_count,
    sum(planned_attendance)::BIGINT AS planned_attendance_count,
    sum(attendance * (pickup_flag + 1))::BIGINT AS attendance_point,
    sum(planned_attendance * (pickup_flag + 1))::BIGINT AS planned_attendance_point
FROM reservation_table WHERE start_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
