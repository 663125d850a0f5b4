SELECT seq, @month(g.target_month) AS target_month, coalesce(store_code, 0) AS store_code, store,
    @number(total_goal) AS kpi_order, @number(du_goal) AS kpi_du, @number(meetup_goal) AS kpi_meetup,
    @number(brochure_goal) AS kpi_brochure, @number(viewing_goal) AS kpi_viewing
FROM store_goals g WHERE tab_no = 0 AND @month(g.target_month) IS NOT NULL
