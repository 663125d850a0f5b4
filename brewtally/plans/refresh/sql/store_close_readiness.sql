SELECT store_code, store, last_order_at, last_view_date,
    coalesce(last_order_at >= '2025-12-01', false) AS orders_ok,
    coalesce(last_view_date >= '2025-12-01', false) AS views_ok,
    coalesce(p.pending_count, 0) AS pending_count,
    orders_ok AND views_ok AND p.pending_count IS NULL AS can_close
FROM stores
LEFT JOIN (
    SELECT store_code, max(ordered_at) AS last_order_at
    FROM clean_orders WHERE ordered_at >= '2025-09-01' GROUP BY ALL
) USING (store_code)
LEFT JOIN (
    SELECT store_code, max(date) AS last_view_date
    FROM viewing_table WHERE date >= '2025-09-01' GROUP BY ALL
) USING (store_code)
LEFT JOIN pending_by_store p USING (store_code)
WHERE @in_kpi_scope(store_code)
