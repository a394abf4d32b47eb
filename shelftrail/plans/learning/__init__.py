"""Models trained on the price history and evaluated on held-out data."""
