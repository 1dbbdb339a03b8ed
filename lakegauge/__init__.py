"""Profile CSV data lakes and discover relationships between their tables with Apache Spark."""

from lakegauge.lake import Lake
from lakegauge.session import build_session
from lakegauge.sources.connection import Connection

__all__ = ["Connection", "Lake", "build_session"]
