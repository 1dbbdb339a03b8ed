"""A persistent catalog of file profiles, built by resumable crawls and updated by change events."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.names import is_csv_path
from lakegauge.operators.changes import CHANGE_ORDER, is_put, get_latest_events
from lakegauge.operators.profile import nest_profiles, profile_files
from lakegauge.plans.profile_crawl import FILE_PROFILE_COLUMNS
from lakegauge.sinks.batch_table import BatchTable, latest_by
from lakegauge.sources.connection import Connection
from lakegauge.sources.csv_files import STATUS_OK, CsvScan, StoredScan, TreeScan
from lakegauge.sources.listing import filter_csv_files
from lakegauge.sources.tasks import STATUS_DENIED, STATUS_MISSING
from lakegauge.toolkit.ordering import with_row_number
from lakegauge.toolkit.scratch import materialize, scratch_scope

DELETED = "deleted"
FILES_PER_BATCH = 100_000

_SCHEMA = """
    file_path string, schema_name string, table_name string, status string,
    column_count int, record_count long,
    columns array<struct<
        column_name: string, data_type: string, distinct_row_count: long, null_row_count: long,
        all_numeric: boolean, all_alphabet: boolean, primary_key: boolean, is_date_column: boolean,
        is_length_uniform: boolean, type_length: int>>,
    run_no int, changed_at timestamp_ntz, change_id long"""


class ProfileCatalog:
    """Stores one entry per file: its profile, its rejection reason or a tombstone.

    The latest change wins regardless of batch order, and any change takes precedence over a crawl.
    Tombstones prevent a late-arriving event for an older version from restoring a deleted file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        merge = latest_by(["file_path"], [*CHANGE_ORDER, "batch_no"])
        self._table = BatchTable(spark, path, _SCHEMA, merge)

    def crawl(
        self,
        connection: Connection,
        files_per_batch: int = FILES_PER_BATCH,
        max_batches: int | None = None,
    ) -> int:
        """Profile the connection's `.csv` files that are not in the catalog yet.

        Each batch is committed atomically, so the job can be interrupted and resumed at any point.
        `max_batches` limits a run so that it fits a time window. Returns the number of files still
        pending.
        """
        with scratch_scope(self._spark):
            pending = self._unknown(
                filter_csv_files(connection.tree().list_files(self._spark))
            )
            remaining = pending.count()
            if remaining == 0:
                return 0
            run_no = (self._table.read().select(F.max("run_no")).first()[0] or 0) + 1
            batches = [pending]
            if remaining > files_per_batch:
                queue = materialize(
                    with_row_number(pending, ["file_path"], "place"), "queue"
                )
                batches = (
                    queue.filter(
                        F.col("place").between(offset + 1, offset + files_per_batch)
                    )
                    for offset in range(0, remaining, files_per_batch)
                )
            for batch in itertools.islice(batches, max_batches):
                self._add(connection, batch, run_no)
                remaining = max(remaining - files_per_batch, 0)
            return remaining

    def add_files(self, connection: Connection, files: DataFrame) -> None:
        """Profile any `files` (`file_path`, `size_bytes`) that are not in the catalog yet."""
        with scratch_scope(self._spark):
            pending = self._unknown(files)
            if not pending.isEmpty():
                self._add(connection, pending, run_no=None)

    def load(self, files: DataFrame) -> None:
        """Initialize the catalog from `files` (`file_path`, `file_bytes`) unless already loaded."""
        if not self._table.has_batch(0):
            with scratch_scope(self._spark):
                scan = StoredScan(files.filter(is_csv_path(F.col("file_path"))))
                self._table.commit(0, _build_entries(scan))

    def apply_changes(self, events: DataFrame) -> None:
        """Apply change events: upsert profiles for written files and tombstones for deleted ones.

        Batches are idempotent and can be applied in any order.
        """
        with scratch_scope(self._spark):
            latest_events = get_latest_events(
                events.filter(is_csv_path(F.col("file_path")))
            )
            latest_events = materialize(latest_events, "winners")
            upserts = _build_entries(StoredScan(latest_events.filter(is_put())))
            tombstones = latest_events.filter(~is_put()).withColumn(
                "status", F.lit(DELETED)
            )
            entries = upserts.unionByName(tombstones, allowMissingColumns=True)
            self._table.commit(self._table.next_batch_no(), entries)

    def profiles(self) -> DataFrame:
        """Return one row per readable file and column, with the file's latest `change_id`."""
        exploded = F.posexplode("columns").alias("column_no", "column")
        columns = self._table.read().select("*", exploded)
        return columns.select("*", "column.*").select(
            *FILE_PROFILE_COLUMNS, "change_id"
        )

    def files(self) -> DataFrame:
        """Return one row per file with its `status`, totals (if readable) and `run_no`."""
        active_files = self._table.read().filter(F.col("status") != DELETED)
        return active_files.select(
            "file_path",
            "status",
            "record_count",
            "column_count",
            _sum_statistic("distinct_row_count").alias("distinct_total"),
            _sum_statistic("null_row_count").alias("null_total"),
            "run_no",
        )

    def rejects(self) -> DataFrame:
        """Return the `file_path` and `status` of each file that could not be read."""
        return (
            self.files()
            .filter(F.col("status") != STATUS_OK)
            .select("file_path", "status")
        )

    def _unknown(self, files: DataFrame) -> DataFrame:
        # An access failure does not mean the file is invalid, so retry denied and missing files.
        processed = self._table.read().filter(
            ~F.col("status").isin(STATUS_DENIED, STATUS_MISSING)
        )
        return materialize(files.join(processed, "file_path", "left_anti"), "pending")

    def _add(
        self, connection: Connection, files: DataFrame, run_no: int | None
    ) -> None:
        scan = TreeScan(connection.tree(), files, connection.encoding)
        entries = _build_entries(scan).withColumn("run_no", F.lit(run_no))
        self._table.commit(self._table.next_batch_no(), entries)


def _build_entries(scan: CsvScan) -> DataFrame:
    profiles = nest_profiles(profile_files(scan.lake()), ["file_id", "column_count"])
    return scan.files.join(profiles, "file_id", "left")


def _sum_statistic(statistic: str) -> Column:
    return F.aggregate(
        F.col("columns")[statistic], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
