"""Readers and writers: source tables, the raw JSON zone, the curated Parquet table and its catalog."""
