"""File change events (puts and deletes), which may arrive late, out of order or more than once."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUT = "put"
DELETE = "delete"
CHANGE_ORDER = ["changed_at", "change_id"]


def filter_puts_and_deletes(events: DataFrame) -> DataFrame:
    """Keep only put and delete events."""
    return events.filter(F.col("change_type").isin(PUT, DELETE))


def is_put() -> Column:
    """Return whether the event is a file write."""
    return F.col("change_type") == PUT


def written_bytes() -> Column:
    """Return the file size for a put (0 if it has no content), or null for other events."""
    return F.when(is_put(), F.zeroifnull(F.octet_length("file_bytes")).cast("long"))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest put or delete per `file_path`, breaking ties by highest `change_id`."""
    event = F.struct(*CHANGE_ORDER, "change_type", "file_bytes")
    latest = F.max_by(event, F.struct(*CHANGE_ORDER)).alias("latest")
    return (
        filter_puts_and_deletes(events)
        .groupBy("file_path")
        .agg(latest)
        .select("file_path", "latest.*")
    )


def apply_change_events(files: DataFrame, events: DataFrame) -> DataFrame:
    """Apply `events` to `files` as upserts and deletes, returning `file_path` and `file_bytes`."""
    changed_paths = filter_puts_and_deletes(events).select("file_path").distinct()
    upserts = (
        get_latest_events(events).filter(is_put()).select("file_path", "file_bytes")
    )
    return (
        files.join(changed_paths, "file_path", "left_anti")
        .select(*upserts.columns)
        .union(upserts)
    )


def split_into_batches(
    events: DataFrame, max_batches: int, time_col: str = "logged_at"
) -> list[DataFrame]:
    """Split events into at most `max_batches` batches of similar size, ordered by `time_col`."""
    epoch_seconds = F.unix_seconds(F.col(time_col).cast("timestamp"))
    fractions = [i / max_batches for i in range(max_batches)]
    starts = (
        events.select(F.percentile_approx(epoch_seconds, fractions)).first()[0] or []
    )
    boundaries = [-math.inf, *sorted(set(starts))[1:], math.inf]
    return [
        events.filter((epoch_seconds >= start) & (epoch_seconds < end))
        for start, end in itertools.pairwise(boundaries)
    ]
