SELECT connected_id, count(*) AS visit, min(ordered_at) AS first_ordered_at,
    max(ordered_at) AS last_ordered_at,
    count(*) FILTER (ordered_at >= '2025-04-01') AS visit_since_april,
    first(store_code ORDER BY seq) FILTER (store_code IS NOT NULL) AS store_code,
    last(university ORDER BY seq) FILTER (university IS NOT NULL) AS university,
    last(faculty ORDER BY seq) FILTER (faculty IS NOT NULL) AS faculty,
    last(grade ORDER BY seq) FILTER (grade IS NOT NULL) AS grade
FROM (SELECT * FROM clean_orders QUALIFY seq = min(seq) OVER (PARTITION BY du_id))
WHERE connected_id IS NOT NULL GROUP BY connected_id
