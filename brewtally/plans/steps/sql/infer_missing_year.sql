SELECT shift, create_time, count(*) AS row_count, shift_in_at
FROM form_responses JOIN checked_responses USING (response_id) GROUP BY ALL
