SELECT section, count(*) AS questions, coalesce(sum(answer_count), 0)::BIGINT AS answer_count
FROM form_questions LEFT JOIN answers_per_question USING (question_id) GROUP BY section
