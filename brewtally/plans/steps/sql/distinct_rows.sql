SELECT DISTINCT * EXCLUDE (seq) FROM brochure_actions
