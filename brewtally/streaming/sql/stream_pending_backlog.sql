SELECT @month_of(start_at) AS month, store_code, count(*) AS bookings,
    sum(planned_attendance)::BIGINT AS pending_count,
    sum(planned_attendance * (pickup_flag + 1))::BIGINT AS pending_points, pending_count = 0 AS settled
FROM current_bookings WHERE start_at IS NOT NULL GROUP BY 1, 2
