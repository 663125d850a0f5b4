SELECT c.order_id, c.connected_id, c.ordered_at, seq, origin, file_name
FROM clean_orders c JOIN drink_orders USING (seq)
