SELECT * FROM (
    SELECT old.seq AS old_seq, old.connected_id, old.order_id, old.ordered_at,
        CASE WHEN new.seq IS NULL THEN 'deleted' WHEN new.seq != old.seq THEN 'replaced'
            WHEN new.visit_count != old.visit_count THEN 'renumbered' END AS change,
        old.visit_count AS old_visit_count, new.seq, new.store_code, new.drink, new.visit_count
    FROM clean_orders old LEFT JOIN (
        SELECT *, CASE WHEN connected_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY connected_id ORDER BY seq) END AS visit_count
        FROM (
            SELECT * FROM checked_orders
            WHERE len(bad_columns) = 0
                AND (origin = 'live' OR NOT coalesce(starts_with(file_name, 'orders_202510_'), false))
            QUALIFY seq = min(seq) OVER (PARTITION BY connected_id, order_id, ordered_at)
        ) LEFT JOIN stores USING (store)
    ) new ON old.order_id = new.order_id AND old.connected_id IS NOT DISTINCT FROM new.connected_id
        AND old.ordered_at IS NOT DISTINCT FROM new.ordered_at
) WHERE change IS NOT NULL
