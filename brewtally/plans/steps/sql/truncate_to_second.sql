SELECT create_time, count(*) AS row_count, date_trunc('second', @instant(create_time)) AS utc_time
FROM form_responses GROUP BY create_time
