SELECT seq, coalesce(member_id, 0) AS member_id, company, coalesce(store_code, 0) AS store_code,
    store, university, faculty, grade, gender, @time(acted_at) AS requested_at, study_field
FROM brochure_actions LEFT JOIN stores USING (store)
WHERE action_type = 'パンフレットがほしい'
