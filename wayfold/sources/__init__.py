"""Readers and writers for Parquet tables, text and CSV files, and tables maintained by jobs."""
