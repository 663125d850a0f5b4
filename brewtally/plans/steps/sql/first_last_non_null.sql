SELECT connected_id, store_code, university, faculty, grade FROM user_visit_summary
