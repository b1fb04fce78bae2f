"""Readers and writers: fixed-schema tables, CSV, Parquet and JSON lines."""
