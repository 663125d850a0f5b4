WITH dated AS (
    SELECT *, regexp_full_match(shift, ' *\d+-\d+ \d+:\d+ *') AS lacks_year,
        CASE WHEN lacks_year THEN year(submitted_at) || '-' || trim(shift, ' ')
            WHEN regexp_full_match(shift, ' *\d+-\d+-\d+ \d+:\d+ *') THEN shift END AS full_shift
    FROM common_fields
)
SELECT * REPLACE (
        @whole(d.staff_number) AS staff_number,
        @whole(d.customer_count) AS customer_count,
        @whole(d.target_count) AS target_count,
        @whole(d.non_announcement) AS non_announcement,
        coalesce(@whole(d.invitation), 0) AS invitation),
    @time(full_shift) AS shift_in_at,
    list_filter([
        CASE WHEN sent_at IS NULL THEN 'create_time' END,
        CASE WHEN @number(d.customer_count) IS NULL THEN 'customer_count' END,
        CASE WHEN @number(d.non_announcement) IS NULL THEN 'non_announcement' END,
        CASE WHEN @number(d.staff_number) IS NULL THEN 'staff_number' END,
        CASE WHEN @number(d.target_count) IS NULL THEN 'target_count' END
    ], lambda name: name IS NOT NULL) AS bad_columns
FROM dated d
