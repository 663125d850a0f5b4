SELECT date, store_code, store,
    coalesce(visit_total, 0) AS visit_total, coalesce(visit_du, 0) AS visit_du,
    coalesce(attendance, 0) AS attendance, coalesce(planned_attendance, 0) AS planned_attendance,
    coalesce(cancell, 0) AS cancell, coalesce(reservation_rows, 0) AS reservation_rows,
    coalesce(viewing, 0) AS viewing, coalesce(total_goal, 0)::DOUBLE AS total_goal,
    coalesce(du_goal, 0) AS du_goal, coalesce(meetup_goal, 0) AS meetup_goal,
    coalesce(brochure_goal, 0) AS brochure_goal, coalesce(viewing_goal, 0) AS viewing_goal
FROM daily_visits
FULL JOIN daily_attendance USING (date, store_code)
FULL JOIN daily_views USING (date, store_code)
FULL JOIN (SELECT target_day AS date, * EXCLUDE (store) FROM daily_goal_table) USING (date, store_code)
LEFT JOIN stores USING (store_code)
WHERE date IS NOT NULL AND @in_kpi_scope(store_code)
