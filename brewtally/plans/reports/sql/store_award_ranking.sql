WITH months AS (
    SELECT DISTINCT month, store_code, store, du, attendance_point, brochure_distribution, viewing
    FROM monthly_store_kpis WHERE month BETWEEN '2025-09-01' AND '2025-11-01'
), metrics AS (
    SELECT m.store_code, m.store, unnest(['du', 'meetup', 'brochure', 'viewing']) AS metric,
        unnest([du, attendance_point, brochure_distribution, viewing]) AS reached,
        unnest([kpi_du, kpi_meetup, kpi_brochure, kpi_viewing]) AS wanted
    FROM months m LEFT JOIN current_monthly_goals g
        ON g.target_month = m.month AND g.store_code = m.store_code
), summed AS (
    SELECT metric, store_code, store, sum(reached)::BIGINT AS actual, coalesce(sum(wanted), 0) AS goal,
        CASE WHEN goal > 0 THEN actual / goal END AS attainment
    FROM metrics GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN attainment IS NOT NULL THEN 1 + (
    SELECT count(*) FROM summed o
    WHERE o.metric = s.metric AND round(o.attainment, 6) > round(s.attainment, 6)
) END AS store_rank
FROM summed s
