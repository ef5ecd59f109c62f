"""Readers and writers: landed feed tables, archived CSV exports, CSV files, Parquet store."""
