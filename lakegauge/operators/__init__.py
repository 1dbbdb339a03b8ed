"""Transformations from a `Lake` or a DataFrame to a DataFrame."""
