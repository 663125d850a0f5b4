SELECT store_code, response_id, r.submitted_at, staff_number, item_no, title, answer
FROM shift_report_table r
LEFT JOIN store_questions USING (store_code)
LEFT JOIN first_answers USING (response_id, question_id)
WHERE store_code IS NOT NULL
