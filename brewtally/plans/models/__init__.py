"""Prediction and clustering models trained on the clean tables."""
