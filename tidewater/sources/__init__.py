"""Readers and writers at the edges: raw CSV exports and Parquet lake tables."""
