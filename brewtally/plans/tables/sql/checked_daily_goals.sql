SELECT *, list_filter([
        CASE WHEN brochure_goal IS NOT NULL AND @number(brochure_goal) IS NULL THEN 'brochure_goal' END,
        CASE WHEN du_goal IS NOT NULL AND @number(du_goal) IS NULL THEN 'du_goal' END,
        CASE WHEN meetup_goal IS NOT NULL AND @number(meetup_goal) IS NULL THEN 'meetup_goal' END,
        CASE WHEN target_day IS NOT NULL AND @time(target_day) IS NULL THEN 'target_day' END,
        CASE WHEN target_month IS NOT NULL AND @month(target_month) IS NULL THEN 'target_month' END,
        CASE WHEN total_goal IS NOT NULL AND @number(total_goal) IS NULL THEN 'total_goal' END,
        CASE WHEN viewing_goal IS NOT NULL AND @number(viewing_goal) IS NULL THEN 'viewing_goal' END
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM store_goals WHERE tab_no IN (1, 2)
