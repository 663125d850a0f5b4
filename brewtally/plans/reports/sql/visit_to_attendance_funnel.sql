SELECT cohort_month, store_code, count(*) AS visitors, count(*) FILTER (bookings > 0) AS booked,
    count(*) FILTER (sessions > 0) AS attended, count(*) FILTER (sessions > 1) AS attended_again,
    median(date_diff('day', first_at::DATE, first_session::DATE)) AS median_days_to_attend
FROM (
    SELECT f.*, count(event_id) AS bookings, count(DISTINCT event_id) FILTER (attendance = 1) AS sessions,
        min(start_at) FILTER (attendance = 1) AS first_session
    FROM first_orders f
    LEFT JOIN current_bookings b ON b.connected_id = f.connected_id AND start_at > first_at
    GROUP BY ALL
) GROUP BY ALL
