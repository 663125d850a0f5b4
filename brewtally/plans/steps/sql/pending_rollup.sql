SELECT coalesce(sum(pending_count), 0)::BIGINT AS pending_count,
    coalesce(sum(pending_points), 0)::BIGINT AS pending_points
FROM pending_by_store
