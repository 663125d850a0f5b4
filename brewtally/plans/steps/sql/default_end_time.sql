SELECT event_date, start_time, end_time, count(*) AS row_count,
    @time(event_date)::DATE + @clock(start_time) AS start_at,
    coalesce(@time(event_date)::DATE + @clock(end_time), start_at + INTERVAL 1 HOUR) AS end_at
FROM company_sessions GROUP BY event_date, start_time, end_time
