SELECT v.store_code AS written_code, store, coalesce(v.store_code, likely_code, 0) AS store_code,
    count(*) AS row_count
FROM video_views v LEFT JOIN loose_store_names ON spelling = @stripped(store) GROUP BY ALL
