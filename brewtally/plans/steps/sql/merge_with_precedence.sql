SELECT connected_id, coalesce(r.store_code, v.store_code) AS store_code,
    coalesce(r.university, v.university) AS university, coalesce(r.faculty, v.faculty) AS faculty,
    coalesce(r.grade, v.grade) AS grade
FROM user_visit_summary v FULL JOIN user_attendance_summary r USING (connected_id)
