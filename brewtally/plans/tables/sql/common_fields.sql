SELECT response_id, sent_at, r.submitted_at, copies,
    max(answer) FILTER (title = '店舗名（シフトインした店舗）') AS store,
    max(answer) FILTER (title = 'スタッフ名（フルネーム）') AS staff_name,
    max(answer) FILTER (title = 'スタッフナンバー（7桁）') AS staff_number,
    max(answer) FILTER (title = 'シフトイン日時') AS shift,
    max(answer) FILTER (title = '接客数') AS customer_count,
    max(answer) FILTER (title = '対象数') AS target_count,
    max(answer) FILTER (title = '未告知数') AS non_announcement,
    max(answer) FILTER (title = '誘致数') AS invitation
FROM distinct_responses r LEFT JOIN first_answers USING (response_id) LEFT JOIN (
    SELECT * FROM form_questions WHERE section = 0
    QUALIFY item_no = min(item_no) OVER (PARTITION BY title)
) USING (question_id)
GROUP BY ALL
