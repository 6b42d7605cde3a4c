"""Readers: Parquet tables, the lake, JDBC, CSV files, SQL dumps and captured pages."""
