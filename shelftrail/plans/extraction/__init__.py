"""Extract product records from fetched pages and API responses and export them as feed files."""
