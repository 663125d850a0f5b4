SELECT connected_id, order_id, ordered_at, seq, store, store_code, drink, copies
FROM clean_orders JOIN (
    SELECT min(seq) AS seq, count(*) AS copies FROM checked_orders WHERE len(bad_columns) = 0
    GROUP BY connected_id, order_id, ordered_at
) USING (seq)
