SELECT event_id, times_listed,
    (SELECT count(*) FROM reservations r WHERE origin = 'live' AND r.event_id = x.event_id)
        AS live_rows_removed,
    count(seq) AS rows_still_counted,
    coalesce(sum(attendance * (pickup_flag + 1)), 0)::BIGINT AS attendance_points,
    coalesce(sum(planned_attendance * (pickup_flag + 1)), 0)::BIGINT AS planned_points
FROM (
    SELECT event_id, count(*) AS times_listed
    FROM excluded_sessions WHERE event_id IS NOT NULL GROUP BY ALL
) x LEFT JOIN reservation_table USING (event_id)
GROUP BY x.event_id, times_listed
