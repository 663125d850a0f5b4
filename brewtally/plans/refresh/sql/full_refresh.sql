SELECT 'order_table' AS table_name, 'written' AS status, count(*) AS row_count FROM order_table
UNION ALL SELECT 'reservation_table', 'written', count(*) FROM reservation_table
UNION ALL SELECT 'session_table', 'built', count(*) FROM session_table
UNION ALL SELECT 'shift_report_table', 'written', count(*) FROM shift_report_table
UNION ALL SELECT 'viewing_table', 'written', count(*) FROM viewing_table
UNION ALL SELECT 'brochure_table', 'written', count(*) FROM brochure_table
UNION ALL SELECT 'daily_goal_table', 'written', count(*) FROM daily_goal_table
UNION ALL SELECT 'monthly_goal_table', 'written', count(*) FROM monthly_goal_table
UNION ALL SELECT 'daily_store_kpis', 'written', count(*) FROM daily_store_kpis
UNION ALL SELECT 'monthly_store_kpis', 'written', count(*) FROM monthly_store_kpis
UNION ALL SELECT 'user_profiles', 'written', count(*) FROM user_profiles
UNION ALL SELECT 'store_report_export', 'written', count(*) FROM store_report_export
