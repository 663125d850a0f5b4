SELECT response_id, shift_in_at, submitted_at
FROM form_responses JOIN checked_responses USING (response_id)
WHERE len(bad_columns) = 0 AND shift_in_at <= submitted_at
