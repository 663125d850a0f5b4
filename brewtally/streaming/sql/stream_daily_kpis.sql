SELECT date, store_code, coalesce(visit_total, 0) AS visit_total, coalesce(visit_du, 0) AS visit_du,
    coalesce(viewing, 0) AS viewing
FROM daily_visits FULL JOIN daily_views USING (date, store_code) WHERE @in_kpi_scope(store_code)
