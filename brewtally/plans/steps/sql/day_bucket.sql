SELECT @time(ordered_at)::DATE AS date, count(*) AS row_count FROM drink_orders GROUP BY ALL
