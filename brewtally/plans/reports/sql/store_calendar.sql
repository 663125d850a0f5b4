SELECT store_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
FROM customer_days GROUP BY store_code
