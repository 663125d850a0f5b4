SELECT *, (target_count - non_announcement) / nullif(target_count, 0) AS announcement_rate,
    invitation / nullif(target_count, 0) AS invitation_rate,
    rank() OVER (PARTITION BY month, store_code ORDER BY invitation DESC) AS store_rank
FROM (
    SELECT @month_of(shift_in_at) AS month, store_code, staff_number,
        last(staff_name ORDER BY shift_in_at) FILTER (staff_name IS NOT NULL) AS staff_name,
        count(*) AS shifts, sum(customer_count)::BIGINT AS customer_count,
        sum(target_count)::BIGINT AS target_count, sum(non_announcement)::BIGINT AS non_announcement,
        sum(invitation)::BIGINT AS invitation
    FROM shift_report_table WHERE store_code IS NOT NULL GROUP BY ALL
)
