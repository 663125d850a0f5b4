SELECT club_id, count(*) AS row_count, if(suffix(club_id, '.0'), left(club_id, -2), club_id) AS lookup_id
FROM reservations GROUP BY club_id
