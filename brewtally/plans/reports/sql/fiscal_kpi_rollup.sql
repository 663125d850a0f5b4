WITH activity AS (
    SELECT ordered_at AS happened_at, store_code, connected_id, du_id, 0 AS attended, 0 AS earned
    FROM clean_orders
    UNION ALL SELECT start_at, store_code, NULL, NULL, attendance, attendance * (pickup_flag + 1)
    FROM reservation_table
), levels AS (
    SELECT year(happened_at) - (month(happened_at) < 4)::INT AS fiscal_year,
        (month(happened_at) + 8) % 12 // 3 + 1 AS fiscal_quarter, store_code,
        count(connected_id) AS visit_total, count(DISTINCT du_id) AS du,
        count(DISTINCT connected_id) AS customers, sum(attended)::BIGINT AS attendance,
        sum(earned)::BIGINT AS attendance_point
    FROM activity WHERE happened_at IS NOT NULL AND @in_kpi_scope(store_code)
    GROUP BY fiscal_year, CUBE (fiscal_quarter, store_code)
)
SELECT l.*, p.du AS prior_du, l.du / nullif(p.du, 0) AS du_ratio
FROM levels l LEFT JOIN levels p ON p.fiscal_year = l.fiscal_year - 1
    AND p.fiscal_quarter IS NOT DISTINCT FROM l.fiscal_quarter
    AND p.store_code IS NOT DISTINCT FROM l.store_code
