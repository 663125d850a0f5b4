SELECT month, store_code, row_number() OVER (whole ORDER BY order_count DESC, drink) AS drink_rank,
    drink, order_count, order_count / sum(order_count) OVER whole AS order_share
FROM (
    SELECT @month_of(ordered_at) AS month, store_code, drink, count(*) AS order_count
    FROM order_table WHERE ordered_at IS NOT NULL AND drink IS NOT NULL GROUP BY ALL
)
WINDOW whole AS (PARTITION BY month, store_code)
QUALIFY drink_rank <= 5
