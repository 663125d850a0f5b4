SELECT event_time, count(*) AS row_count,
    nullif(regexp_extract(event_time, '\d\d:\d\d:\d\d'), '') AS start_clock
FROM reservations GROUP BY event_time
