SELECT response_id, entry.question_id AS question_id, submitted_at,
    coalesce(entry.text_answers[1], '') AS answer, coalesce(len(entry.text_answers), 0) AS value_count
FROM (
    SELECT response_id, submitted_at, unnest(answers) AS entry, generate_subscripts(answers, 1) AS place
    FROM distinct_responses
) WHERE entry.question_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY response_id, entry.question_id)
