SELECT event_id, student_reserved, student_attendance, coalesce(b.open, 0) AS booked,
    coalesce(b.came, 0) AS attended, student_reserved - booked AS reserved_gap,
    student_attendance - attended AS attendance_gap,
    CASE WHEN seq IS NULL THEN 'no_session' WHEN b.open IS NULL THEN 'no_bookings'
        WHEN reserved_gap <> 0 OR attendance_gap <> 0 THEN 'mismatch' ELSE 'match' END AS verdict
FROM current_sessions FULL JOIN (
    SELECT event_id, count(*) FILTER (cancell = 0) AS open, count(*) FILTER (attendance = 1) AS came
    FROM current_bookings GROUP BY ALL
) b USING (event_id)
