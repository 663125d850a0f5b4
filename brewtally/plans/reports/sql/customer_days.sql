SELECT DISTINCT store_code, connected_id, ordered_at::DATE AS date
FROM order_table WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL
