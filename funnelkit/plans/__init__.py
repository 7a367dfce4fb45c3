"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables and returns a DataFrame; builds also write snapshot tables."""
