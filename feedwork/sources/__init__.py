"""Readers: parquet tables (batch and stream), landed text files, landing
folders and JDBC sources."""
