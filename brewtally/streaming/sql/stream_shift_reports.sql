SELECT * FROM shift_report_table
