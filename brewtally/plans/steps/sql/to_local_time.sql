SELECT create_time, row_count, utc_time + INTERVAL 9 HOUR AS submitted_at FROM truncate_to_second
