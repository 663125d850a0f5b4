SELECT event_id, member_id, seq, connected_id, start_at, store_code, company, pickup_flag,
    attendance, planned_attendance, cancell, no_show, count(*) OVER booking AS versions,
    [attendance, planned_attendance, cancell, no_show]
        <> arg_min([attendance, planned_attendance, cancell, no_show], seq) OVER booking AS status_changed
FROM reservation_versions
WINDOW booking AS (PARTITION BY event_id, member_id)
QUALIFY seq = max(seq) OVER booking
