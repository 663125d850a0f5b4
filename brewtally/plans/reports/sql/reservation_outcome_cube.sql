SELECT *, cancell / bookings AS cancel_rate, no_show / nullif(attendance + no_show, 0) AS no_show_rate
FROM (
    SELECT grouping(meetup_type, grade, reservation_way) AS rolled_up, meetup_type, grade,
        reservation_way, count(*) AS bookings, sum(attendance)::BIGINT AS attendance,
        sum(planned_attendance)::BIGINT AS planned_attendance, sum(cancell)::BIGINT AS cancell,
        sum(no_show)::BIGINT AS no_show
    FROM current_bookings GROUP BY CUBE (meetup_type, grade, reservation_way)
) WHERE bookings > 0
