"""Graph analyses of customer identities, student co-attendance and store transitions."""
