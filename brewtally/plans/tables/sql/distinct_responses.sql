SELECT response_id, any_value(@instant(create_time)) AS sent_at,
    date_trunc('second', sent_at + INTERVAL 9 HOUR) AS submitted_at,
    any_value(answers) AS answers, count(*) AS copies
FROM form_responses GROUP BY response_id
