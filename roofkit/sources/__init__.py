"""Readers and writers: parquet tables, landed JSON site-model files and CSV."""
