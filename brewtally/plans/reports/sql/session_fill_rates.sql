SELECT @month_of(start_at) AS month, store_code, meetup_type, count(*) AS sessions,
    count(canceled_at) AS cancelled_sessions,
    coalesce(sum(student_attendance_max) FILTER (canceled_at IS NULL), 0)::BIGINT AS seats,
    coalesce(sum(student_reserved) FILTER (canceled_at IS NULL), 0)::BIGINT AS reserved,
    coalesce(sum(student_attendance) FILTER (canceled_at IS NULL), 0)::BIGINT AS attended,
    count(*) FILTER (canceled_at IS NULL AND student_reserved > student_attendance_max) AS overbooked,
    attended / nullif(seats, 0) AS fill_rate,
    median(student_attendance / student_attendance_max)
        FILTER (canceled_at IS NULL AND student_attendance_max > 0) AS median_fill
FROM current_sessions LEFT JOIN stores USING (store) WHERE start_at IS NOT NULL GROUP BY 1, 2, 3
