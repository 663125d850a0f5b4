SELECT du_id, count(*) AS row_count FROM clean_orders GROUP BY du_id
