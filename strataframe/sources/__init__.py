"""Readers and writers for Parquet, CSV, delimited text, databases and versioned tables."""
