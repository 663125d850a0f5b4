SELECT written, count(*) AS row_count, @time(written) AS ordered_at,
    written IS NOT NULL AND ordered_at IS NULL AS is_rejected
FROM (SELECT ordered_at AS written FROM drink_orders) GROUP BY written
