SELECT attend_status, cancel_note, count(*) AS row_count,
    if(attend_status = '参加', 1, 0)::BIGINT AS attendance,
    if(attend_status = '参加予定' AND coalesce(cancel_note, '') NOT IN ('キャンセル', '無断欠席'),
        1, 0)::BIGINT AS planned_attendance,
    if(attend_status = 'キャンセル' OR attend_status = '参加予定' AND cancel_note = 'キャンセル',
        1, 0)::BIGINT AS cancell,
    if(attend_status = '無断欠席' OR attend_status = '参加予定' AND cancel_note = '無断欠席',
        1, 0)::BIGINT AS no_show
FROM reservations GROUP BY attend_status, cancel_note
