"""Readers and writers for event logs, CSV files, Parquet tables and synthetic events."""
