SELECT reservation_id, count(*) AS row_count FROM reservation_table GROUP BY reservation_id
