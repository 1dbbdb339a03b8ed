"""Single-process reference implementations of all exact queries, sharing no library code."""
