"""Readers and writers: Parquet tables, delivered JSON lines, table sinks."""
