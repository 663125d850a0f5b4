SELECT *, if(table_name IN ('order_table', 'reservation_table'), 1, 2)::BIGINT AS attempt
FROM full_refresh
