SELECT item_no, coalesce(question_id, 'No ID') AS question_id, title, section,
    section = 0 AS is_common, store
FROM form_questions LEFT JOIN stores ON store_code = section
