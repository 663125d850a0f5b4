WITH counted AS (
    SELECT store_code, connected_id, date + age::INT AS date, age, is_first
    FROM (
        SELECT *, date = min(date) OVER (PARTITION BY store_code, connected_id) AS is_first,
            unnest(range(28)) AS age
        FROM customer_days
    )
)
SELECT date, store_code, count(DISTINCT connected_id) FILTER (age = 0) AS active_1d,
    count(DISTINCT connected_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT connected_id) AS active_28d, count(*) FILTER (age = 0 AND is_first) AS new_customers,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM store_calendar LEFT JOIN counted USING (store_code, date) GROUP BY date, store_code
