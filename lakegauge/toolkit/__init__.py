"""General-purpose DataFrame utilities that are robust to data skew."""
