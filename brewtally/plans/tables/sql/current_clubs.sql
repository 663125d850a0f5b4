SELECT regexp_replace(c.club_id, '\.0\z', '') AS club_id, club_name,
    @number(c.goal_attendance) AS goal_attendance
FROM clubs c WHERE c.club_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY regexp_replace(c.club_id, '\.0\z', ''))
