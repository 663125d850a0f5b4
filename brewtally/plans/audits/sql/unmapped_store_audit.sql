WITH cleaned AS (
    SELECT 'order' AS feed, store, store_code FROM clean_orders
    UNION ALL SELECT 'reservation', store, store_code FROM reservation_table
    UNION ALL SELECT 'brochure', store, store_code FROM brochure_table
    UNION ALL SELECT 'daily_goal', store, store_code FROM daily_goal_table
    UNION ALL SELECT 'shift_report', store, store_code FROM shift_report_table
)
SELECT feed, store, count(*) AS row_count, named_rows, likely_code AS suggested_code
FROM (SELECT *, count(store) OVER (PARTITION BY feed) AS named_rows FROM cleaned)
LEFT JOIN loose_store_names ON spelling = @stripped(store)
WHERE store IS NOT NULL AND coalesce(store_code, 0) = 0 GROUP BY ALL
