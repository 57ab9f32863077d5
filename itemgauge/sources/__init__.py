"""Readers and writers for Parquet, CSV with headers, delivered files and incremental stores."""
