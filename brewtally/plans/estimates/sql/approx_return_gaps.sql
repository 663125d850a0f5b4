SELECT store_code, count(*) AS gap_count, quantile_disc(gap, 0.5) AS p50_days,
    quantile_disc(gap, 0.9) AS p90_days, quantile_disc(gap, 0.99) AS p99_days, max(gap) AS max_days
FROM (
    SELECT store_code, date - lag(date) OVER (PARTITION BY store_code, connected_id ORDER BY date) AS gap
    FROM customer_days
) WHERE gap IS NOT NULL GROUP BY ROLLUP (store_code) HAVING count(*) > 0
