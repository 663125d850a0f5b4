WITH RECURSIVE present AS (
    SELECT member_id, event_id, club_id FROM current_bookings
    WHERE attendance = 1 AND meetup_type = '対面'
), reached(member_id, hops, nearest_club_id) USING KEY (member_id) AS (
    SELECT member_id, 0::BIGINT, min(club_id)
    FROM present SEMI JOIN current_clubs USING (club_id) GROUP BY member_id
    UNION ALL
    SELECT b.member_id, min(hops) + 1, min(nearest_club_id)
    FROM reached JOIN present a USING (member_id) JOIN present b USING (event_id)
    WHERE b.member_id NOT IN (SELECT member_id FROM recurring.reached)
    GROUP BY b.member_id
)
SELECT * FROM (SELECT DISTINCT member_id FROM present) LEFT JOIN reached USING (member_id)
