"""End-to-end jobs that read a source, run operators and write to a caller-specified folder."""
