"""Entity resolution for products and brands across URLs, names and spellings."""
