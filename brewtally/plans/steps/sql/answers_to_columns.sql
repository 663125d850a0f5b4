SELECT response_id, create_time, store, staff_name, staff_number, shift, customer_count,
    target_count, non_announcement, invitation
FROM form_responses JOIN common_fields USING (response_id)
