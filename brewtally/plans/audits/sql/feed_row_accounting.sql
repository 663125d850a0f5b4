WITH counts(table_name, source_rows, checked, out_of_scope, kept) AS (
    VALUES
    ('order_table', (SELECT count(*) FROM drink_orders), (SELECT count(*) FROM checked_orders),
        (SELECT count(*) FROM clean_orders WHERE store_code IS NULL OR store_code >= 500),
        (SELECT count(*) FROM order_table)),
    ('reservation_table', (SELECT count(*) FROM reservations),
        (SELECT count(*) FROM checked_reservations), 0, (SELECT count(*) FROM reservation_table)),
    ('session_table', (SELECT count(*) FROM company_sessions),
        (SELECT count(*) FROM checked_sessions), 0, (SELECT count(*) FROM session_table)),
    ('viewing_table', (SELECT count(*) FROM video_views),
        (SELECT count(*) FROM checked_views), 0, (SELECT count(*) FROM viewing_table)),
    ('brochure_table', (SELECT count(*) FROM brochure_actions),
        (SELECT count(*) FROM brochure_table), 0, (SELECT count(*) FROM brochure_table)),
    ('daily_goal_table', (SELECT count(*) FROM checked_daily_goals),
        (SELECT count(*) FROM checked_daily_goals), 0, (SELECT count(*) FROM daily_goal_table)),
    ('monthly_goal_table', (SELECT count(*) FROM store_goals WHERE tab_no = 0),
        (SELECT count(*) FROM monthly_goal_table), 0, (SELECT count(*) FROM monthly_goal_table))
), faulty AS (SELECT table_name, count(*) AS faults FROM rejected_rows GROUP BY ALL)
SELECT table_name, source_rows, source_rows - checked AS dropped, coalesce(faults, 0) AS rejected,
    checked - rejected - out_of_scope - kept AS repeated, out_of_scope, kept
FROM counts LEFT JOIN faulty USING (table_name)
