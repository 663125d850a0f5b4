SELECT connected_id, attendance_since_april FROM user_attendance_summary
