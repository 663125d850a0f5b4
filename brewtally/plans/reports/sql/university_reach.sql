SELECT university, grade, count(*) AS customers, count(*) FILTER (visit > 0) AS visitors,
    count(*) FILTER (attendance > 0) AS attendees,
    count(*) FILTER (visit > 0 AND attendance > 0) AS visiting_attendees,
    count(*) FILTER (visit_since_april > 0 OR attendance_since_april > 0) AS active_since_april,
    sum(visit)::BIGINT AS visits, sum(attendance)::BIGINT AS attendances,
    attendees / customers AS attendee_share
FROM user_profiles GROUP BY university, grade
