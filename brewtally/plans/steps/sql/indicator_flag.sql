SELECT pickup, count(*) AS row_count, if(pickup = '注力している', 1, 0)::BIGINT AS pickup_flag
FROM reservations GROUP BY pickup
