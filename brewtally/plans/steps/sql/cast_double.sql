SELECT satisfaction, count(*) AS row_count, @number(satisfaction) AS read_as
FROM reservations GROUP BY satisfaction
