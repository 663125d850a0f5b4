SELECT entry.question_id AS question_id, count(*) AS answer_count
FROM (SELECT unnest(answers) AS entry FROM form_responses) GROUP BY ALL
