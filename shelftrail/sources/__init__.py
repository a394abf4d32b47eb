"""Readers and writers: landing directories, feed files, Parquet tables and warehouses."""
