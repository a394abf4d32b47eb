"""The star schema: a price fact table with brand, category and calendar dimensions."""
