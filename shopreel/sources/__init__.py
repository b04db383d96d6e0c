"""Readers and writers: Parquet tables, topic logs, JSON and CSV files, table upkeep."""
