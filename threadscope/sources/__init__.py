"""Readers and writers: Parquet tables, JSON-lines dumps (plain or bzip2), TSV and text reports."""
