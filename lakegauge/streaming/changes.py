"""Maintain a file catalog and daily activity statistics from a stream of change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegauge.functions.names import top_folder
from lakegauge.operators.changes import (
    DELETE,
    filter_puts_and_deletes,
    is_put,
    written_bytes,
)
from lakegauge.sinks.batch_table import BatchTable, summed_by
from lakegauge.streaming.runner import start_deduplicated_stream

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_CATALOG_SCHEMA = """
    file_path string, is_present boolean, change_id long, updated_at timestamp_ntz,
    size_bytes long, change_count long"""
_DAILY_STATS_SCHEMA = """
    top_folder string, change_day date, puts long, deletes long, bytes_written long,
    paths_touched long, late_notices long"""
_DAILY_KEYS = ["top_folder", "change_day"]


class FileCatalogStream:
    """Track the latest state of each file path, even when change events arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = BatchTable(
            spark, f"{folder}/table", _CATALOG_SCHEMA, _merge_path_states
        )

    def load(self, files: DataFrame) -> None:
        """Load the path, `modified_at` and size of existing files. Call before the first run."""
        snapshot_df = files.select(
            "file_path",
            F.lit(True).alias("is_present"),
            F.col("modified_at").alias("updated_at"),
            F.octet_length("file_bytes").alias("size_bytes"),
            F.lit(0).alias("change_count"),
        )
        self._table.commit(0, snapshot_df)

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start applying the change events that have arrived since the last run."""
        states = filter_puts_and_deletes(events).select(
            "file_path",
            is_put().alias("is_present"),
            "change_id",
            F.col("changed_at").alias("updated_at"),
            written_bytes().alias("size_bytes"),
        )

        def aggregate_by_path(batch_df: DataFrame) -> DataFrame:
            return _merge_path_states(batch_df.withColumn("change_count", F.lit(1)))

        return start_deduplicated_stream(
            states, self._table, self._folder, interval, aggregate_by_path
        )

    def read(self) -> DataFrame:
        """Return one row per file path, including deleted paths."""
        return self._table.read()


class DailyChangeStream:
    """Aggregate changes by top-level folder and day. Late events update the day they occurred."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = BatchTable(
            spark, f"{folder}/table", _DAILY_STATS_SCHEMA, summed_by(_DAILY_KEYS)
        )

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start aggregating the change events that have arrived since the last run."""
        is_late = F.col("logged_at") > F.col("changed_at") + F.expr(LATENESS_THRESHOLD)
        event_details = F.struct(
            "change_id",
            "change_type",
            written_bytes().alias("size"),
            is_late.alias("is_late"),
        )
        # Emit a second row per event with null details; once deduplicated, these count distinct paths.
        expanded_df = events.select(
            top_folder(F.col("file_path")).alias("top_folder"),
            F.col("changed_at").cast("date").alias("change_day"),
            "file_path",
            F.inline(F.array(event_details, F.lit(None))),
        )

        def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
            return batch_df.groupBy(*_DAILY_KEYS).agg(
                F.count_if(is_put()).alias("puts"),
                F.count_if(F.col("change_type") == DELETE).alias("deletes"),
                F.zeroifnull(F.sum("size")).alias("bytes_written"),
                F.count_if(F.col("change_id").isNull()).alias("paths_touched"),
                F.count_if("is_late").alias("late_notices"),
            )

        return start_deduplicated_stream(
            expanded_df, self._table, self._folder, interval, aggregate_by_day
        )

    def read(self) -> DataFrame:
        """Return one row per top-level folder and day with at least one change event."""
        return self._table.read()


def _merge_path_states(states: DataFrame) -> DataFrame:
    """Keep the latest state per path and sum change counts. Any change overrides the initial load."""
    is_change = F.col("change_id").isNotNull().alias("changed")
    latest_state = F.max(
        F.struct(is_change, "updated_at", "change_id", "is_present", "size_bytes")
    )
    return (
        states.groupBy("file_path")
        .agg(latest_state.alias("winner"), F.sum("change_count").alias("change_count"))
        .select("file_path", "winner.*", "change_count")
    )
