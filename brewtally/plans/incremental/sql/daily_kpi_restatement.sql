WITH archived_orders AS (
    SELECT * FROM checked_orders WHERE len(bad_columns) = 0 AND origin <> 'live'
    QUALIFY seq = min(seq) OVER (PARTITION BY connected_id, order_id, ordered_at)
), archived_reservations AS (
    SELECT * EXCLUDE (seq, origin, file_name), min(seq) AS seq
    FROM checked_reservations WHERE origin <> 'live' GROUP BY ALL
), figures(is_new, date, store_code, total, du, attended, planned, cancelled) AS (
    SELECT true, *, 0, 0, 0 FROM daily_visits
    UNION ALL
    SELECT true, date, store_code, 0, 0, attendance, planned_attendance, cancell FROM daily_attendance
    UNION ALL
    SELECT false, ordered_at::DATE, store_code, count(connected_id), count(DISTINCT connected_id), 0, 0, 0
    FROM archived_orders JOIN stores USING (store) GROUP BY 2, 3
    UNION ALL
    SELECT false, start_at::DATE, store_code, 0, 0, attendance, planned_attendance, cancell
    FROM reservation_versions SEMI JOIN archived_reservations USING (seq)
)
SELECT date, store_code,
    sum(if(is_new, total, 0))::BIGINT AS visit_total, sum(if(is_new, du, 0))::BIGINT AS visit_du,
    sum(if(is_new, attended, 0))::BIGINT AS attendance,
    sum(if(is_new, planned, 0))::BIGINT AS planned_attendance,
    sum(if(is_new, cancelled, 0))::BIGINT AS cancell,
    sum(if(is_new, total, -total))::BIGINT AS visit_total_change,
    sum(if(is_new, du, -du))::BIGINT AS visit_du_change,
    sum(if(is_new, attended, -attended))::BIGINT AS attendance_change,
    sum(if(is_new, planned, -planned))::BIGINT AS planned_attendance_change,
    sum(if(is_new, cancelled, -cancelled))::BIGINT AS cancell_change
FROM figures WHERE date IS NOT NULL AND @in_kpi_scope(store_code) GROUP BY date, store_code
HAVING [visit_total_change, visit_du_change, attendance_change, planned_attendance_change,
    cancell_change] <> [0, 0, 0, 0, 0]
