"""Readers and writers: Parquet tables, CSV exports and landed API responses."""
