"""Readers and writers: Parquet tables, landed response pages, CSV exports."""
