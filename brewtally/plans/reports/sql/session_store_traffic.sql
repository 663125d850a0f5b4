SELECT event_id, s.store_code, start_at, end_at,
    count(*) FILTER (ordered_at >= start_at) AS order_count,
    count(DISTINCT connected_id) FILTER (ordered_at >= start_at) AS customers,
    count(*) FILTER (ordered_at < end_at - INTERVAL 7 DAY) AS orders_week_before,
    order_count - orders_week_before AS uplift
FROM (SELECT * FROM current_sessions JOIN stores USING (store)) s
LEFT JOIN clean_orders o ON o.store_code = s.store_code
    AND ordered_at >= start_at - INTERVAL 7 DAY AND ordered_at < end_at
WHERE meetup_type = '対面' AND canceled_at IS NULL AND end_at > start_at GROUP BY 1, 2, 3, 4
