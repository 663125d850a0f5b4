SELECT * FROM session_table QUALIFY seq = max(seq) OVER (PARTITION BY event_id)
