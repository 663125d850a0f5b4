SELECT *, date BETWEEN '2025-09-01' AND '2025-11-30' AS in_period FROM day_bucket
