SELECT written, count(*) AS row_count, @whole(written) AS student_attendance,
    student_attendance IS NULL AS is_rejected
FROM (SELECT student_attendance AS written FROM company_sessions) GROUP BY written
