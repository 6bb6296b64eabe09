"""Readers and writers for CSV files, databases, landing tables and Parquet tables."""
