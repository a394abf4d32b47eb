"""Load staged records into the warehouse, and maintain and publish the price history."""
