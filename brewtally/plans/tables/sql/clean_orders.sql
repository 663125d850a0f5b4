SELECT seq, order_id, ordered_at, store_code, store, connected_id,
    CASE WHEN connected_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY connected_id ORDER BY seq) END AS visit_count,
    customer_group, grade, graduation_year,
    replace(replace(replace(university, ' /', ''), '大学 ', '大学'), 'その他 ', 'その他') AS university,
    faculty, order_type,
    coalesce(strftime(ordered_at, '%Y-%m-%d'), 'NaT') || '_' || connected_id || '_'
        || coalesce(store_code::VARCHAR, 'nan') AS du_id,
    drink
FROM (
    SELECT * FROM checked_orders WHERE len(bad_columns) = 0
    QUALIFY seq = min(seq) OVER (PARTITION BY connected_id, order_id, ordered_at)
) LEFT JOIN stores USING (store)
