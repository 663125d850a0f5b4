SELECT response_id, submitted_at, store_code, store, staff_number,
    regexp_replace(staff_name, '[ \x{3000}]', '', 'g') AS staff_name,
    shift_in_at, customer_count, target_count, non_announcement, invitation
FROM (
    SELECT * FROM checked_responses WHERE len(bad_columns) = 0
    QUALIFY row_number() OVER (
        PARTITION BY staff_number, shift_in_at ORDER BY sent_at DESC, response_id DESC) = 1
) LEFT JOIN stores USING (store)
WHERE shift_in_at <= submitted_at
