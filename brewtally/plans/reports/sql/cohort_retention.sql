WITH followed AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(date) FROM customer_days)))) AS months_since
    FROM first_orders
), active AS (SELECT DISTINCT connected_id, @month_of(date) AS month FROM customer_days)
SELECT cohort_month, store_code, months_since, count(*) AS cohort_size,
    count(month) AS active_customers, count(month) / count(*) AS retention
FROM followed f LEFT JOIN active a
    ON a.connected_id = f.connected_id AND a.month = cohort_month + to_months(months_since::INT)
GROUP BY ALL
