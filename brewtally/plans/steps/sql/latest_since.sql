SELECT 'order' AS feed, max(ordered_at) AS observed_at
FROM order_table WHERE ordered_at >= '2025-09-01'
UNION ALL SELECT 'viewing', max(date)::TIMESTAMP FROM viewing_table WHERE date >= '2025-09-01'
