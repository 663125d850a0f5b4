WITH marked AS (
    SELECT *, coalesce(date_diff('second', lag(ordered_at) OVER (
        PARTITION BY connected_id, store_code ORDER BY ordered_at, seq), ordered_at) >= 7200, true) AS opens
    FROM clean_orders
    WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL AND store_code IS NOT NULL
)
SELECT connected_id, store_code, started_at, max(ordered_at) AS ended_at, count(*) AS order_count
FROM (
    SELECT *, max(ordered_at) FILTER (opens) OVER (
        PARTITION BY connected_id, store_code ORDER BY ordered_at, seq) AS started_at
    FROM marked
) GROUP BY ALL
