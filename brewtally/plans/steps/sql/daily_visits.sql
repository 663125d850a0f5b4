SELECT ordered_at::DATE AS date, store_code, count(connected_id) AS visit_total,
    count(DISTINCT connected_id) AS visit_du
FROM clean_orders WHERE ordered_at IS NOT NULL AND store_code IS NOT NULL GROUP BY ALL
