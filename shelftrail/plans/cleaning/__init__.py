"""Routine reshaping, type casting and deduplication of feeds, catalogs and warehouse tables."""
