SELECT view_date, month_label, count(*) AS row_count, @time(view_date)::DATE AS date,
    @month(month_label) AS month
FROM video_views GROUP BY view_date, month_label
