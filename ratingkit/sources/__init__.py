"""Readers and writers: parquet tables, raw text exports, CSV output."""
