"""Assortment analyses: pack sizes, stock availability and product churn."""
