"""Stage JSON feed files as cleaned Parquet and report on the source files."""
