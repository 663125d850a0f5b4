SELECT seq, store, coalesce(store_code, likely_code, 0) AS store_code,
    @month(g.target_month) AS target_month, connection_key, connection_number,
    @time(g.target_day)::DATE AS target_day, day_name,
    coalesce(@whole(g.total_goal), 0) AS total_goal, @number(g.du_goal) AS du_goal,
    @number(g.meetup_goal) AS meetup_goal, @number(g.brochure_goal) AS brochure_goal,
    @number(g.viewing_goal) AS viewing_goal
FROM (
    SELECT * EXCLUDE (seq, tab_no), min(seq) AS seq
    FROM checked_daily_goals WHERE len(bad_columns) = 0 GROUP BY ALL
) g LEFT JOIN loose_store_names ON spelling = @stripped(store)
