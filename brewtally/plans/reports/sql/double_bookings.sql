WITH held AS (SELECT * FROM current_bookings WHERE attendance + planned_attendance = 1)
SELECT member_id, a.event_id AS event_id_a, b.event_id AS event_id_b, a.start_at AS start_at_a,
    b.start_at AS start_at_b,
    date_diff('second', greatest(a.start_at, b.start_at), least(a.end_at, b.end_at)) AS overlap_seconds,
    a.attendance + b.attendance = 2 AS both_attended
FROM held a JOIN held b USING (member_id)
WHERE a.event_id < b.event_id AND a.start_at < b.end_at AND b.start_at < a.end_at
