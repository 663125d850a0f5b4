SELECT *, bool_and(ok) OVER () AS can_close FROM (
    SELECT *, coalesce(observed_at >= '2025-12-01', false) AS ok FROM latest_since
    UNION ALL SELECT *, coalesce(observed_at >= '2025-12-01', true) FROM earliest_pending
)
