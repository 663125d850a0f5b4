SELECT store_code, seq, v.store AS written_name, s.store
FROM video_views v LEFT JOIN stores s USING (store_code)
