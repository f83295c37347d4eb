"""Readers and writers for input tables, landed CSV exports, the Parquet warehouse, databases and extracts."""
