WITH firsts AS (
    SELECT member_id, company, min(requested_at) AS lead_at FROM brochure_table
    WHERE member_id <> 0 AND company IS NOT NULL AND requested_at IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT l.member_id, l.company, lead_at, min(booked_at) AS first_booking, max(attendance) AS came
    FROM firsts l LEFT JOIN current_bookings b ON b.member_id = l.member_id AND b.company = l.company
        AND booked_at BETWEEN lead_at AND lead_at + INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT @month_of(lead_at) AS month, company, count(*) AS leads, count(first_booking) AS booked,
    count(*) FILTER (came = 1) AS attended, booked / leads AS booking_rate,
    avg(date_diff('second', lead_at, first_booking) / 3600) AS avg_hours_to_booking
FROM followed GROUP BY 1, 2
