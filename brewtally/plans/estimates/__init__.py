"""Approximate analytics using sketches and summaries whose size does not grow with the data."""
