"""Readers and writers for Parquet tables, CSV feeds, database tables and persisted job state."""
