SELECT * REPLACE (
        @time(s.event_date)::DATE AS event_date,
        @whole(s.company_attendance) AS company_attendance,
        @whole(s.student_attendance_max) AS student_attendance_max,
        @whole(s.student_reserved) AS student_reserved,
        @whole(s.student_attendance) AS student_attendance,
        @time(s.created_at) AS created_at,
        @time(s.canceled_at) AS canceled_at),
    list_filter([
        CASE WHEN s.canceled_at IS NOT NULL AND @time(s.canceled_at) IS NULL THEN 'canceled_at' END,
        CASE WHEN @number(s.company_attendance) IS NULL THEN 'company_attendance' END,
        CASE WHEN s.created_at IS NOT NULL AND @time(s.created_at) IS NULL THEN 'created_at' END,
        CASE WHEN s.event_date IS NOT NULL AND @time(s.event_date) IS NULL THEN 'event_date' END,
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN @clock(start_time) IS NULL THEN 'start_time' END,
        CASE WHEN @number(s.student_attendance) IS NULL THEN 'student_attendance' END,
        CASE WHEN @number(s.student_attendance_max) IS NULL THEN 'student_attendance_max' END
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM company_sessions s
WHERE start_time IS NOT NULL AND NOT (origin = 'live' AND event_id IS NULL)
