"""General-purpose DataFrame operators designed for heavily skewed keys."""
