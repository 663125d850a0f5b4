WITH observed AS (
    SELECT connected_id, ordered_at, seq, unnest(['university', 'faculty', 'grade']) AS attribute,
        unnest([university, faculty, grade]) AS attribute_value
    FROM clean_orders WHERE connected_id IS NOT NULL AND ordered_at IS NOT NULL
), changes AS (
    SELECT *, attribute_value IS DISTINCT FROM lag(attribute_value) OVER (
        PARTITION BY connected_id, attribute ORDER BY ordered_at, seq) AS changed
    FROM observed WHERE attribute_value IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY connected_id, attribute ORDER BY ordered_at, seq) AS version_no
    FROM changes
)
SELECT connected_id, attribute, version_no, attribute_value, min(ordered_at) AS valid_from,
    lead(min(ordered_at)) OVER (PARTITION BY connected_id, attribute ORDER BY version_no) AS valid_to,
    count(*) AS order_count, valid_to IS NULL AS is_current
FROM numbered GROUP BY 1, 2, 3, 4
