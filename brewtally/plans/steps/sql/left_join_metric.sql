SELECT connected_id, coalesce(attendance_since_april, 0) AS attendance_since_april
FROM user_visit_summary LEFT JOIN user_attendance_summary USING (connected_id)
