WITH faulty AS (SELECT table_name, count(*) AS faults FROM rejected_rows GROUP BY ALL)
SELECT table_name,
    CASE
        WHEN faults > 0 THEN 'failed'
        WHEN table_name = 'monthly_goal_table'
            AND 'daily_goal_table' IN (SELECT table_name FROM faulty) THEN 'failed'
        WHEN table_name IN ('daily_store_kpis', 'monthly_store_kpis', 'user_profiles') AND EXISTS (
            SELECT 1 FROM faulty WHERE table_name IN ('order_table', 'reservation_table')
        ) THEN 'skipped'
        WHEN table_name = 'store_report_export'
            AND 'shift_report_table' IN (SELECT table_name FROM faulty) THEN 'skipped'
        ELSE status
    END AS status,
    coalesce(faults, 0) AS rejected_count, NOT EXISTS (SELECT 1 FROM faulty) AS run_ok
FROM full_refresh LEFT JOIN faulty USING (table_name)
