SELECT entry.question_id AS question_id, coalesce(entry.text_answers[1], '') AS answer,
    count(*) AS row_count
FROM (SELECT unnest(answers) AS entry FROM form_responses) GROUP BY ALL
