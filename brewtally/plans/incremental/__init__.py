"""Incremental updates to stored tables, without a full rebuild.

Every update is published atomically and is idempotent, so an interrupted job can always be
recovered by rerunning it.
"""
