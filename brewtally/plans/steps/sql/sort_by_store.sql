SELECT store_code, count(*) AS reports FROM shift_report_table
GROUP BY ALL ORDER BY store_code NULLS FIRST
