"""Readers and writers: Parquet tables, comment export CSV text, result sinks."""
