SELECT connected_id, first(store_code ORDER BY days_there DESC, store_code) AS store_code,
    count(DISTINCT date) AS visit_days, max(date) AS last_visit,
    DATE '2025-12-10' - max(date) AS days_away, (max(date) - min(date)) / (visit_days - 1) AS usual_gap_days
FROM (
    SELECT *, count(*) OVER (PARTITION BY connected_id, store_code) AS days_there
    FROM customer_days WHERE date <= '2025-12-10'
) ANTI JOIN (
    SELECT connected_id FROM current_bookings WHERE planned_attendance = 1 AND start_at >= '2025-12-10'
) USING (connected_id)
GROUP BY connected_id HAVING visit_days >= 5 AND days_away >= 60
