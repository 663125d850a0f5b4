WITH days AS (
    SELECT date, store_code FROM daily_visits UNION SELECT date, store_code FROM daily_attendance
), months AS (
    SELECT month, store_code FROM monthly_visit_days
    UNION SELECT month, store_code FROM monthly_points
    UNION SELECT month, store_code FROM monthly_brochures
), affected AS (
    SELECT 'daily_store_kpis' AS table_name, 'written' AS status, count(*) AS row_count,
        ['brochure_goal', 'du_goal', 'meetup_goal', 'total_goal', 'viewing', 'viewing_goal']
            AS omitted_columns
    FROM days WHERE @in_kpi_scope(store_code)
    UNION ALL SELECT 'monthly_store_kpis', 'written', count(*),
        ['kpi_brochure', 'kpi_du', 'kpi_meetup', 'kpi_viewing', 'viewing']
    FROM months WHERE @in_kpi_scope(store_code)
    UNION ALL
    SELECT unnest(['viewing_table', 'daily_goal_table', 'monthly_goal_table']), 'failed', NULL, []
)
SELECT * FROM affected
UNION ALL SELECT *, [] FROM full_refresh ANTI JOIN affected USING (table_name)
