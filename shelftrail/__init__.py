"""Retail price history on Spark: from fetched shop pages to a tested star schema and its reports."""

__version__ = "0.1.0"
