SELECT false AS is_total, * FROM pending_by_store
UNION ALL SELECT true, NULL, * FROM pending_rollup
