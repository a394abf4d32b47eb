"""Price trend analyses by product, category and shop, and across shops."""
