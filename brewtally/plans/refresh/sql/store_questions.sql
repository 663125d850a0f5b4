SELECT item_no, question_id, title, section AS store_code
FROM form_questions WHERE question_id IN (SELECT question_id FROM first_answers)
