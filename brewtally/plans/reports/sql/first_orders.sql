SELECT connected_id, ordered_at AS first_at, @month_of(ordered_at) AS cohort_month, store_code
FROM order_table WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY connected_id ORDER BY ordered_at, seq) = 1
