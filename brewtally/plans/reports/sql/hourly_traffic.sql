SELECT store_code, weekday_no, hour_no, count(*) AS order_count,
    count(DISTINCT connected_id) AS customers, open_days, count(*) / open_days AS avg_orders,
    max(in_this_hour) AS peak_orders
FROM (
    SELECT *, isodow(ordered_at) AS weekday_no, hour(ordered_at) AS hour_no,
        count(DISTINCT ordered_at::DATE) OVER (PARTITION BY store_code, isodow(ordered_at)) AS open_days,
        count(*) OVER (PARTITION BY store_code, date_trunc('hour', ordered_at)) AS in_this_hour
    FROM order_table WHERE ordered_at IS NOT NULL
) GROUP BY store_code, weekday_no, hour_no, open_days
