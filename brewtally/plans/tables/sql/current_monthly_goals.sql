SELECT * FROM monthly_goal_table QUALIFY seq = max(seq) OVER (PARTITION BY target_month, store_code)
