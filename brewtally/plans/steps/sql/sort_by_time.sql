SELECT submitted_at, response_id FROM distinct_responses ORDER BY submitted_at NULLS FIRST, response_id
