SELECT seq, event_id, company, store, session_status, event_type, company_attendance,
    student_attendance_max, target_year,
    CASE meetup_type WHEN 'オンラインMeetup (自宅から参加)' THEN 'オンライン'
        WHEN 'Meetup (店舗開催)' THEN '対面' ELSE meetup_type END AS meetup_type,
    student_reserved, student_attendance, created_at, canceled_at, pickup,
    event_date + @clock(start_time) AS start_at,
    coalesce(event_date + @clock(end_time), start_at + INTERVAL 1 HOUR) AS end_at
FROM (
    SELECT * EXCLUDE (seq, origin, file_name), min(seq) AS seq
    FROM checked_sessions WHERE len(bad_columns) = 0 GROUP BY ALL
)
