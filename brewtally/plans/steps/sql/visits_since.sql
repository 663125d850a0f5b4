SELECT connected_id, count(DISTINCT du_id) FILTER (ordered_at >= '2025-04-01') AS visit_since_april
FROM clean_orders WHERE connected_id IS NOT NULL GROUP BY ALL
