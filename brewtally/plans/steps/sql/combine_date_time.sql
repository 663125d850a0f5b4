SELECT event_date, start_time, count(*) AS row_count,
    @time(event_date)::DATE + @clock(start_time) AS start_at
FROM company_sessions GROUP BY event_date, start_time
