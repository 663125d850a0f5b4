SELECT * EXCLUDE (graduation_year, store_label, month_label, helper_a, helper_b, helper_c)
FROM video_views
