"""Readers and writers: typed Parquet tables, the raw JSON-lines export, tab-separated results."""
