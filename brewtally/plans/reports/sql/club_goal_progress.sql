SELECT *, CASE WHEN goal_attendance > 0 THEN attendance / goal_attendance END AS attainment,
    attendance >= goal_attendance AS goal_met
FROM (
    SELECT club_id, c.club_name, c.goal_attendance, count(*) FILTER (b.attendance = 1) AS attendance,
        count(*) FILTER (b.planned_attendance = 1) AS planned_attendance,
        count(*) FILTER (b.no_show = 1) AS no_show,
        count(DISTINCT member_id) FILTER (b.attendance = 1) AS attendees
    FROM current_clubs c LEFT JOIN current_bookings b USING (club_id) GROUP BY ALL
)
