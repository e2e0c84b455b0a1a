"""Readers and writers: tables, whole files, text lines, Parquet folders, JDBC and ranges."""
