"""Structured Streaming jobs that incrementally update a stored table.

Each job owns one folder containing its table and checkpoint. `start` processes the available data
and stops, or keeps running if given a trigger interval. In both modes it resumes from the last
checkpoint. No job uses a watermark, because late-arriving rows must never be dropped.
"""
