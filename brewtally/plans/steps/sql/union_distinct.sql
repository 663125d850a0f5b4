SELECT * EXCLUDE (seq, origin, file_name), min(seq) AS seq FROM company_sessions GROUP BY ALL
