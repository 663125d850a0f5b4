SELECT store_code, count(*) AS requests, max(requested_at) AS last_requested_at
FROM brochure_table GROUP BY ALL
