SELECT connected_id, sum(attendance)::BIGINT AS attendance, count(cancel_note) AS cancel,
    min(start_at) AS first_event_datetime, max(start_at) AS last_event_datetime,
    count(*) FILTER (attendance = 1 AND start_at >= '2025-04-01') AS attendance_since_april,
    first(store_code ORDER BY uses DESC, store_code) FILTER (store_code IS NOT NULL) AS store_code,
    last(university ORDER BY seq) FILTER (university IS NOT NULL) AS university,
    last(faculty ORDER BY seq) FILTER (faculty IS NOT NULL) AS faculty,
    last(grade ORDER BY seq) FILTER (grade IS NOT NULL) AS grade
FROM (SELECT *, count(*) OVER (PARTITION BY connected_id, store_code) AS uses FROM reservation_table)
WHERE connected_id IS NOT NULL GROUP BY connected_id
