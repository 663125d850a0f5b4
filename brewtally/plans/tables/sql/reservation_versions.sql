-- Every valid row, repeats included; is_first marks the first of each set of equal rows.
WITH valid AS (
    SELECT * REPLACE (regexp_replace(r.club_id, '\.0\z', '') AS club_id),
        regexp_extract(event_time, '\d\d:\d\d:\d\d') AS start_clock,
        CASE WHEN attend_status = '参加予定' AND cancel_note IN ('キャンセル', '無断欠席')
            THEN cancel_note ELSE coalesce(attend_status, '') END AS state,
        seq = min(seq) OVER (PARTITION BY event_id, event_date, event_time, attend_status,
            cancel_note, pickup, r.club_id, connected_id, member_id, store, company, meetup_type,
            reservation_reason, grade, enrollment_year_month, reservation_day,
            graduation_year_month, university, study_field, faculty, major, gender, hometown,
            satisfaction, reservation_way) AS is_first
    FROM checked_reservations r WHERE len(bad_columns) = 0
), timed AS (SELECT *, event_date + @clock(start_clock) AS start_at FROM valid)
SELECT seq,
    coalesce(strftime(start_at, '%Y-%m-%d %H:%M:%S'), 'NaT') || '_' || event_id || '_'
        || coalesce(connected_id, 'nan') AS reservation_id,
    start_at, start_at + INTERVAL 1 HOUR AS end_at, event_id, connected_id, member_id, store_code,
    store, company,
    CASE meetup_type WHEN 'オンラインMeetup' THEN 'オンライン' WHEN 'Meetup (店舗開催)' THEN '対面'
        ELSE meetup_type END AS meetup_type,
    (state = '参加')::BIGINT AS attendance, (state = '参加予定')::BIGINT AS planned_attendance,
    (state = 'キャンセル')::BIGINT AS cancell, (state = '無断欠席')::BIGINT AS no_show,
    reservation_reason, grade, enrollment_year_month, reservation_day, graduation_year_month,
    university, study_field, faculty, major, gender, hometown, satisfaction, reservation_way,
    (pickup IS NOT DISTINCT FROM '注力している')::BIGINT AS pickup_flag,
    club_id, club_name, goal_attendance, cancel_note, is_first
FROM timed LEFT JOIN stores USING (store) LEFT JOIN current_clubs USING (club_id)
