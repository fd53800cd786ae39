"""Readers and writers: Parquet tables, declared-schema CSV and report sinks."""
