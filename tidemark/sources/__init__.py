"""Readers and writers: Parquet tables, staged CSV files and generated batches."""
