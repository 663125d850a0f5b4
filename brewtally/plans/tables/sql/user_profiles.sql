SELECT * FROM (
    SELECT connected_id, coalesce(visit, 0) AS visit, first_ordered_at, last_ordered_at,
        visit_since_april, coalesce(attendance, 0) AS attendance, coalesce(cancel, 0) AS cancel,
        first_event_datetime, last_event_datetime, attendance_since_april,
        coalesce(r.university, v.university) AS university, coalesce(r.faculty, v.faculty) AS faculty,
        coalesce(r.grade, v.grade) AS grade, coalesce(r.store_code, v.store_code, 0) AS store_code
    FROM user_visit_summary v FULL JOIN user_attendance_summary r USING (connected_id)
) LEFT JOIN stores USING (store_code)
WHERE store_code < 500
