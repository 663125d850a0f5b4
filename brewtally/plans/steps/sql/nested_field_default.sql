SELECT item_no, coalesce(question_id, 'No ID') AS question_id, coalesce(answer_count, 0) AS answer_count
FROM form_questions LEFT JOIN answers_per_question USING (question_id)
