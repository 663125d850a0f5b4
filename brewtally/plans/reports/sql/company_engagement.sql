WITH activity AS (
    SELECT start_at AS happened_at, company, canceled_at IS NULL AS held FROM current_sessions
    UNION ALL BY NAME
    SELECT start_at AS happened_at, company, attendance AS came, no_show AS missed, member_id,
        @number(satisfaction) AS rating
    FROM current_bookings
    UNION ALL BY NAME
    SELECT requested_at AS happened_at, company, true AS requested, member_id FROM brochure_table
)
SELECT @month_of(happened_at) AS month, company, count(*) FILTER (held) AS sessions,
    count(came) AS bookings, count(*) FILTER (came = 1) AS attendance,
    count(*) FILTER (missed = 1) AS no_show,
    avg(rating) FILTER (came = 1 AND rating BETWEEN 1 AND 5) AS avg_satisfaction,
    count(requested) AS brochure_requests,
    count(DISTINCT member_id) FILTER (member_id <> 0 AND (came = 1 OR requested)) AS students_reached
FROM activity WHERE happened_at IS NOT NULL AND company IS NOT NULL GROUP BY ALL
