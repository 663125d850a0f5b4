"""Data quality audits for rows dropped in cleaning, feed discrepancies and late-arriving data."""
