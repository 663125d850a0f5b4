SELECT * REPLACE (@time(o.ordered_at) AS ordered_at),
    list_filter([
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN o.ordered_at IS NOT NULL AND @time(o.ordered_at) IS NULL THEN 'ordered_at' END
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM drink_orders o
