"""Readers and writers: Parquet tables, CSV, message topics, models and scalers."""
