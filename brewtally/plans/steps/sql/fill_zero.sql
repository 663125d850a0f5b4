SELECT store_code, count(*) AS row_count, coalesce(store_code, 0) AS counted_under
FROM video_views GROUP BY store_code
