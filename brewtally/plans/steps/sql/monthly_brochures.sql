SELECT @month_of(requested_at) AS month, store_code, count(*) AS brochure_distribution
FROM brochure_table WHERE requested_at IS NOT NULL GROUP BY ALL
