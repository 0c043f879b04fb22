"""Readers and writers: Parquet tables, listing CSV exports, text files and JDBC tables."""
