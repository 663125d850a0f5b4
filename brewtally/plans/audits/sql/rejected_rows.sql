SELECT * FROM (
    SELECT 'order_table' AS table_name, seq::VARCHAR AS row_ref, bad_columns FROM checked_orders
    UNION ALL SELECT 'reservation_table', seq::VARCHAR, bad_columns FROM checked_reservations
    UNION ALL SELECT 'session_table', seq::VARCHAR, bad_columns FROM checked_sessions
    UNION ALL SELECT 'viewing_table', seq::VARCHAR, bad_columns FROM checked_views
    UNION ALL SELECT 'daily_goal_table', seq::VARCHAR, bad_columns FROM checked_daily_goals
    UNION ALL SELECT 'shift_report_table', response_id, bad_columns FROM checked_responses
) WHERE len(bad_columns) > 0
