SELECT staff_name, count(*) AS row_count, regexp_replace(staff_name, '[ \x{3000}]', '', 'g') AS joined
FROM answers_to_columns GROUP BY staff_name
