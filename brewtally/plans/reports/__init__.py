"""Reports built from the cleaned tables: goals, stores, sessions, staff and customers."""
