SELECT month, b.store_code, len(times) AS requests, kpi_brochure AS goal,
    CASE WHEN goal > 0 THEN times[ceil(goal)::BIGINT] END AS reached_at
FROM (
    SELECT @month_of(requested_at) AS month, store_code, list(requested_at ORDER BY requested_at) AS times
    FROM brochure_table WHERE requested_at IS NOT NULL AND @in_kpi_scope(store_code) GROUP BY ALL
) b LEFT JOIN current_monthly_goals g ON g.target_month = b.month AND g.store_code = b.store_code
