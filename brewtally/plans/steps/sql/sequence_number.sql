SELECT seq, connected_id, visit_count FROM clean_orders
