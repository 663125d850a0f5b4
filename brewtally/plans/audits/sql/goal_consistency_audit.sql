WITH days AS (
    SELECT target_day, store_code, count(*) AS versions, last(du_goal ORDER BY seq) AS du
    FROM daily_goal_table WHERE target_day IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT @month_of(target_day) AS month, store_code, count(*) AS known,
        count(*) FILTER (versions > 1) AS conflicts, sum(du) AS du
    FROM days GROUP BY ALL
), stated AS (
    SELECT target_month AS month, store_code, count(*) AS versions,
        last(kpi_du ORDER BY seq) AS monthly_du
    FROM monthly_goal_table GROUP BY ALL
)
SELECT month, store_code, coalesce(known, 0) AS goal_days,
    day(last_day(month)) - goal_days AS missing_days, coalesce(conflicts, 0) AS conflict_days,
    coalesce(versions, 0) AS monthly_rows, coalesce(du, 0) AS daily_du, monthly_du,
    daily_du / nullif(monthly_du, 0) AS du_ratio
FROM summed FULL JOIN stated USING (month, store_code)
