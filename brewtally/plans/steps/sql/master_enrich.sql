SELECT club_id, seq, club_name, goal_attendance
FROM (SELECT regexp_replace(club_id, '\.0\z', '') AS club_id, seq FROM reservations)
LEFT JOIN current_clubs USING (club_id)
