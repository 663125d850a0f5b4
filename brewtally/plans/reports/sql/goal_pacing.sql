WITH goals AS (
    SELECT target_day AS date, store_code, last(du_goal ORDER BY seq) AS goal
    FROM daily_goal_table WHERE target_day IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS date
    FROM (
        SELECT @month_of(date) AS month, store_code FROM daily_visits
        UNION SELECT @month_of(date), store_code FROM goals
    ) WHERE @in_kpi_scope(store_code)
), running AS (
    SELECT date, store_code, coalesce(v.visit_du, 0) AS visit_du, coalesce(goal, 0) AS du_goal,
        (sum(coalesce(v.visit_du, 0)) OVER (whole ORDER BY date))::BIGINT AS du_to_date,
        sum(coalesce(goal, 0)) OVER (whole ORDER BY date) AS goal_to_date,
        sum(coalesce(goal, 0)) OVER whole AS month_goal
    FROM calendar LEFT JOIN daily_visits v USING (date, store_code)
    LEFT JOIN goals USING (date, store_code)
    WINDOW whole AS (PARTITION BY month, store_code)
)
SELECT *, CASE WHEN goal_to_date > 0 THEN du_to_date / goal_to_date END AS pace,
    pace * month_goal AS projected_du
FROM running
