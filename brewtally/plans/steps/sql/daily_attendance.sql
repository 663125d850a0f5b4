SELECT start_at::DATE AS date, store_code, sum(attendance)::BIGINT AS attendance,
    sum(planned_attendance)::BIGINT AS planned_attendance, sum(cancell)::BIGINT AS cancell,
    count(*) AS reservation_rows
FROM reservation_table WHERE start_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
