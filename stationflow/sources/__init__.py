"""Readers and writers: Parquet tables, the raw JSON Lines table, result tables, the topic."""
