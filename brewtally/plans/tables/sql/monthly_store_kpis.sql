SELECT month, store_code, store, coalesce(du, 0) AS du,
    coalesce(attendance_count, 0) AS attendance_count,
    coalesce(planned_attendance_count, 0) AS planned_attendance_count,
    coalesce(attendance_point, 0) AS attendance_point,
    coalesce(planned_attendance_point, 0) AS planned_attendance_point,
    coalesce(kpi_du, 0) AS kpi_du, coalesce(kpi_meetup, 0) AS kpi_meetup,
    coalesce(kpi_brochure, 0) AS kpi_brochure, coalesce(kpi_viewing, 0) AS kpi_viewing,
    coalesce(viewing, 0) AS viewing, coalesce(brochure_distribution, 0) AS brochure_distribution
FROM monthly_visit_days
FULL JOIN monthly_points USING (month, store_code)
FULL JOIN monthly_views USING (month, store_code)
FULL JOIN monthly_brochures USING (month, store_code)
FULL JOIN (
    SELECT target_month AS month, * EXCLUDE (store) FROM monthly_goal_table
) USING (month, store_code)
LEFT JOIN stores USING (store_code)
WHERE @in_kpi_scope(store_code)
