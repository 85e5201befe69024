"""Readers for the lake's inputs: Parquet tables, CSV files, JSON lines, documents and events."""
