"""Data quality checks for the warehouse, incoming feeds and upstream crawls."""
