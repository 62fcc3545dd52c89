"""Readers and writers: Parquet tables, CSV files and uploaded CSV lines."""
