"""Validation and ingestion of incoming CSV and JSON files."""
