"""Batch jobs. Each takes a SparkSession and a source folder; its transforms take DataFrames."""
