SELECT * EXCLUDE (is_first) FROM reservation_versions WHERE is_first
