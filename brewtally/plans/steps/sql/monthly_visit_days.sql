SELECT @month_of(ordered_at) AS month, store_code, count(DISTINCT du_id) AS du
FROM clean_orders WHERE ordered_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
