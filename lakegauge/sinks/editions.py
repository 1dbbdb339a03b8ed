"""Versioned outputs: each run publishes a full new version without overwriting or deleting data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lakegauge.toolkit import storage
from lakegauge.toolkit.scratch import scratch_scope

_PREFIX, _MARKER = "edition-", "_PUBLISHED"


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path for a single writer and publish it if the block succeeds."""
    existing_versions = _list_version_numbers(spark, folder)
    path = _path(folder, max(existing_versions, default=0) + 1)
    with scratch_scope(spark):
        yield path
    file_system, marker_path = storage.resolve_hadoop_path(spark, f"{path}/{_MARKER}")
    file_system.create(marker_path, False).close()


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    for version in sorted(_list_version_numbers(spark, folder), reverse=True):
        if storage.exists(spark, f"{_path(folder, version)}/{_MARKER}"):
            return _path(folder, version)
    raise FileNotFoundError(f"Nothing has been published in {folder}")


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    names = storage.list_child_names(spark, folder)
    return [
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    ]


def _path(folder: str, version: int) -> str:
    return f"{folder}/{_PREFIX}{version:06d}"
