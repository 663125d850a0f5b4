"""Operator-triggered jobs: refresh, preview, store sheets and period close."""
