SELECT *, list_filter([
        CASE WHEN view_date IS NOT NULL AND @time(view_date) IS NULL THEN 'view_date' END,
        CASE WHEN viewing IS NOT NULL AND @number(viewing) IS NULL THEN 'viewing' END
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM video_views
