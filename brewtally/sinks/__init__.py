"""Output sinks: published Parquet tables and per-store CSV sheets."""
