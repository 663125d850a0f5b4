SELECT store_code, rows_before AS report_count, column_count FROM store_report_reexport
