SELECT response_id, question_id, submitted_at, title, section, answer, value_count
FROM first_answers LEFT JOIN (
    SELECT * FROM form_questions QUALIFY item_no = min(item_no) OVER (PARTITION BY question_id)
) USING (question_id)
