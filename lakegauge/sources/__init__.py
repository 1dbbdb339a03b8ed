"""Readers for directory trees on any storage backend, CSV files, manifests and Parquet tables."""
