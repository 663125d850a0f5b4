WITH calendar AS (
    SELECT store_code, last_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT store_code, min(date) AS first_day, max(max(date)) OVER () AS last_day
        FROM daily_visits GROUP BY store_code
    )
), silent AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_code ORDER BY date))::INT AS run
    FROM calendar ANTI JOIN daily_visits USING (store_code, date)
)
SELECT store_code, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_days,
    bool_or(date = last_day) AS still_open
FROM silent GROUP BY store_code, run HAVING count(*) >= 3
