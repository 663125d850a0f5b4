SELECT month, store_code, count(*) AS order_count, count(*) FILTER (delay > 0) AS late_orders,
    max(delay) AS max_delay_months, late_orders / order_count AS late_share
FROM (
    SELECT @month_of(ordered_at) AS month, store_code, date_diff(
        'month', ordered_at, max(ordered_at) OVER (PARTITION BY store_code ORDER BY seq)) AS delay
    FROM clean_orders WHERE ordered_at IS NOT NULL AND store_code IS NOT NULL
) GROUP BY month, store_code
