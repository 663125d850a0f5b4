SELECT connected_id, store_code FROM user_attendance_summary
