SELECT seq, @time(view_date)::DATE AS date, coalesce(@whole(v.viewing), 0) AS viewing, store,
    coalesce(store_code, 0) AS store_code, video
FROM checked_views v WHERE len(bad_columns) = 0
