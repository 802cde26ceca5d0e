"""Readers and writers for CSV exports, Parquet tables and the shared scratch folder."""
