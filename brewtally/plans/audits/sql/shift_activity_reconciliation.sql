SELECT happened_at::DATE AS date, store_code, count(*) FILTER (kind = 'report') AS reports,
    sum(customers)::BIGINT AS reported_customers, sum(invitation)::BIGINT AS reported_invitations,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'booking') AS bookings_made,
    reported_customers / nullif(order_count, 0) AS served_ratio,
    order_count > 0 AND reports = 0 AS report_missing
FROM (
    SELECT 'report' AS kind, shift_in_at AS happened_at, store_code, customer_count AS customers,
        invitation
    FROM shift_report_table
    UNION ALL SELECT 'order', ordered_at, store_code, 0, 0 FROM clean_orders
    UNION ALL SELECT 'booking', booked_at, store_code, 0, 0 FROM current_bookings
) WHERE happened_at IS NOT NULL AND @in_kpi_scope(store_code) GROUP BY 1, 2
