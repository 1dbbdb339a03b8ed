"""Read any number of CSV files, each with its own header, in a single query plan.

Spark's CSV source requires one schema for all files, silently repairs invalid bytes and records
with extra fields, and cannot split files with quoted newlines. This module instead reads
record-aligned blocks and parses them with column expressions in two passes. The first validates
every file and retains only its header and counts. The second is lazy and returns the records of
the valid files, assigning row numbers without a shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions import csv_text
from lakegauge.functions.names import parse_table_path
from lakegauge.lake import Lake, field_at, with_column_names
from lakegauge.sources.blocks import fetch_record_blocks, compute_block_ranges
from lakegauge.sources.tree import FileTree
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import (
    repartition_round_robin,
    broadcast_if_small,
    mark_as_subset,
    compute_split_size,
)

STATUS_OK = "ok"
BLOCK_BYTES = (256 * 1024, 4 * 1024**2)
BLOCK_RECORDS_RANGE = (8_000, 50_000)
OPEN_COST_BYTES = 64 * 1024
MAX_GATHERED_BYTES = 512 * 1024**2
# A task holds the distinct values of its files in memory, so tasks are sized by cell count.
CELLS_PER_TASK = 500_000

_SCAN_RESULT_COLUMNS = ["status", "header_names", "record_count"]
_BLOCK_COLUMNS = ["file_id", "file_path", "column_count", "earlier_records", "records"]


class CsvScan(ABC):
    """Base class for scans that expose each file's status and the records of readable files.

    Attributes:
        files: `file_id`, `file_path`, the names parsed from the path, and `status`: ok,
            undecodable, empty or malformed; or denied or missing if the file could not be
            fetched. Only ok files have `column_names` and a `record_count`.
        tasks: The recommended number of tasks for the input size.
    """

    def __init__(self, scan_results_df: DataFrame, tasks: int):
        named_df = with_column_names(scan_results_df).drop("header_names")
        self.files = named_df.withColumns(parse_table_path(F.col("file_path")))
        self.tasks = tasks

    def rejects(self) -> DataFrame:
        """Return the `file_path` and `status` of each rejected file."""
        return self.files.filter(F.col("status") != STATUS_OK).select(
            "file_path", "status"
        )

    def lake(self, only: DataFrame | None = None) -> Lake:
        """Return a `Lake` of readable files. If `only` is given, read just its `file_id`s."""
        readable_df = _filter_by_file_ids(
            self.files.filter(F.col("status") == STATUS_OK), only
        )
        block_dfs = self._readable_blocks(only)
        return _ScannedLake(
            files=readable_df.drop("status", "record_count"),
            records=_records(reduce(DataFrame.union, block_dfs), "file_id"),
            record_counts=readable_df.select("file_id", "record_count"),
            scan=self,
            blocks=block_dfs,
        )

    def text_records(self) -> DataFrame:
        """Return `file_path`, `row_no` and `field_values`, null-padded to the column count."""
        blocks_df = reduce(DataFrame.union, self._readable_blocks(None))
        padded_values = F.transform(
            F.sequence(F.lit(0), F.col("column_count") - 1), field_at
        )
        records_df = _records(blocks_df, "file_path", "column_count")
        return records_df.select(
            "file_path", "row_no", padded_values.alias("field_values")
        )

    @abstractmethod
    def _readable_blocks(self, only: DataFrame | None) -> list[DataFrame]:
        """Return the blocks of files that fit in one task, followed by those of any larger files.

        Each block has a `records` array and an `earlier_records` offset; both include the header.
        """


class TreeScan(CsvScan):
    """A scan of CSV files in a `FileTree`, listed by `file_path` and `size_bytes`.

    By default, `block_bytes` is derived from the input size and bounded by `BLOCK_BYTES`.
    Blocks on slow storage are fetched once and materialized in the shared folder for later passes.
    """

    def __init__(
        self,
        tree: FileTree,
        files: DataFrame,
        encoding: str = csv_text.UTF_8,
        block_bytes: int | None = None,
    ):
        self._tree = tree
        self._encoding = csv_text.normalize_encoding(encoding)
        spark = files.sparkSession
        size = F.col("size_bytes")
        file_count, total_bytes, max_file_bytes = files.select(
            F.count(size), F.sum(size), F.max(size)
        ).first()
        total_bytes = total_bytes or 0
        max_file_bytes = max_file_bytes or 0
        tasks = tree.tasks_for(spark, total_bytes + file_count * OPEN_COST_BYTES)
        block_bytes = block_bytes or compute_split_size(
            spark, total_bytes, *BLOCK_BYTES
        )
        self._block_no = F.col("start") / block_bytes

        full_range = F.lit(0).cast("long").alias("start"), size.alias("end")
        ranges_df = files.filter(size <= block_bytes).select("file_path", *full_range)
        split_args = (
            tree,
            files.filter(size > block_bytes),
            self._encoding,
            block_bytes,
            tasks,
        )
        if tree.is_slow:
            contents_df = self._read(ranges_df, tasks)
            if max_file_bytes > block_bytes:
                contents_df = contents_df.union(fetch_record_blocks(*split_args))
            contents_df = self._copy = materialize(contents_df, "contents")
            tasks = replace(tree, max_tasks=None).tasks_for(spark, total_bytes)
        else:
            if max_file_bytes > block_bytes:
                ranges_df = ranges_df.union(compute_block_ranges(*split_args))
            contents_df = self._read(ranges_df, tasks)
        self._blocks = materialize(_inspect_files(self._split(contents_df)), "blocks")

        threshold = compute_split_size(
            spark, total_bytes, block_bytes, MAX_GATHERED_BYTES
        )
        self._size_classes = (
            [size <= threshold, size > threshold]
            if max_file_bytes > threshold
            else [size <= threshold]
        )
        first_blocks_df = self._blocks.filter(F.col("start") == 0)
        super().__init__(
            first_blocks_df.select("file_id", "file_path", *_SCAN_RESULT_COLUMNS), tasks
        )

    def _readable_blocks(self, only: DataFrame | None) -> list[DataFrame]:
        ranges_df = _filter_by_file_ids(
            self._blocks.filter(F.col("record_count") > 0), only
        )
        ranges_df = ranges_df.withColumn("column_count", F.size("header_names")).drop(
            *_SCAN_RESULT_COLUMNS
        )
        count_matches = F.array_size("records") == F.col("own_records")
        changed_error = F.raise_error(
            F.concat("file_path", F.lit(" changed while it was being read"))
        )
        return [
            self._split(self._read_again(ranges_df.filter(size_filter)))
            .withColumn(
                "records",
                F.when(count_matches, F.col("records")).otherwise(changed_error),
            )
            .select(*_BLOCK_COLUMNS)
            for size_filter in self._size_classes
        ]

    def _read(self, ranges_df: DataFrame, tasks: int) -> DataFrame:
        return self._tree.read_ranges(
            repartition_round_robin(ranges_df, tasks, "file_path", self._block_no)
        )

    def _read_again(self, ranges_df: DataFrame) -> DataFrame:
        if self._tree.is_slow:
            return self._copy.join(ranges_df, ["file_path", "start", "end"])
        return self._read(ranges_df, self.tasks)

    def _split(self, contents_df: DataFrame) -> DataFrame:
        text = csv_text.decode(
            F.col("content"), F.lit(self._encoding), F.col("start") == 0
        )
        return contents_df.withColumn("records", csv_text.split_records(text)).drop(
            "content"
        )


class StoredScan(CsvScan):
    """A scan of CSV files stored as `file_path` and `file_bytes` rows, such as change log payloads.

    `encoding` may be a column of `UTF_8` and `LATIN_1` values, so one scan can read a file in both
    encodings. Additional input columns are passed through to `files`. Spark cannot split a single
    value across tasks, so one task splits a large file into blocks of `block_records` records,
    which are then repartitioned for downstream processing.
    """

    def __init__(
        self,
        files: DataFrame,
        encoding: str | Column = csv_text.UTF_8,
        block_records: int | None = None,
    ):
        if isinstance(encoding, str):
            encoding = F.lit(csv_text.normalize_encoding(encoding))
        content = F.coalesce("file_bytes", F.lit(b""))
        file_id = F.unhex(F.md5(F.concat_ws("/", encoding, "file_path")))
        self._stored = files.withColumn("file_id", file_id)
        self._split = csv_text.split_records(
            csv_text.decode(content, encoding, F.lit(True))
        )

        passthrough_columns = [
            name for name in self._stored.columns if name != "file_bytes"
        ]
        scan_results_df = self._inspected(self._stored).select(
            *passthrough_columns, *_SCAN_RESULT_COLUMNS
        )
        self._outcomes = materialize(scan_results_df, "outcomes")
        cell_count_sum = F.sum(F.col("record_count") * F.size("header_names"))
        stats_df = self._outcomes.select(
            F.sum("record_count"), cell_count_sum, F.max("record_count")
        )
        total_records, total_cells, self._most_records = stats_df.fillna(0).first()
        spark = files.sparkSession
        self._block_records = block_records or compute_split_size(
            spark, total_records, *BLOCK_RECORDS_RANGE
        )
        tasks = max(
            spark.sparkContext.defaultParallelism, total_cells // CELLS_PER_TASK
        )
        super().__init__(self._outcomes, tasks)

    def _inspected(self, stored_df: DataFrame) -> DataFrame:
        blocks_df = stored_df.withColumn("records", self._split)
        return _with_scan_result(
            blocks_df.withColumns({**_block_summary_columns(), "problem": F.lit(None)})
        )

    def _readable_blocks(self, only: DataFrame | None) -> list[DataFrame]:
        stored_df = _filter_by_file_ids(self._stored, only)
        is_large = F.col("record_count") > self._block_records
        file_columns = ["file_id", "file_path", F.size("header_names")]
        # Rescanning small files is cheaper than shuffling their bytes to join the scan results.
        single_block = F.lit(0).cast("long"), F.when(~is_large, F.col("records"))
        small_file_blocks_df = (
            self._inspected(stored_df)
            .select(*file_columns, *single_block)
            .toDF(*_BLOCK_COLUMNS)
        )
        if self._most_records <= self._block_records:
            return [small_file_blocks_df]
        block_starts = F.sequence(
            F.lit(0), F.size("records") - 1, F.lit(self._block_records)
        )
        large_file_blocks_df = (
            stored_df.filter(F.octet_length("file_bytes") > self._block_records)
            .join(
                self._outcomes.filter(is_large).select("file_id", "header_names"),
                "file_id",
            )
            .withColumn("records", self._split)
            .withColumn("start", F.explode(block_starts))
            .select(
                *file_columns,
                "start",
                F.slice("records", F.col("start") + 1, self._block_records),
            )
            .toDF(*_BLOCK_COLUMNS)
        )
        block_no = F.col("earlier_records") / self._block_records
        return [
            small_file_blocks_df,
            repartition_round_robin(
                large_file_blocks_df, self.tasks, "file_id", block_no
            ),
        ]


@dataclass(frozen=True)
class _ScannedLake(Lake):
    """A `Lake` that tracks its source blocks so it can prune files or repartition by file."""

    scan: CsvScan
    blocks: list[DataFrame]

    def restricted_to(self, files: DataFrame) -> Lake:
        return self.scan.lake(
            only=mark_as_subset(
                files, _filter_by_file_ids(self.files, files).select("file_id")
            )
        )

    def parts(self) -> list[Lake]:
        small_file_blocks_df, *large_file_block_dfs = self.blocks
        colocated_df = small_file_blocks_df.repartition(self.scan.tasks, "file_id")
        return [
            self.with_records(_records(blocks_df, "file_id"))
            for blocks_df in (colocated_df, *large_file_block_dfs)
        ]


def _records(blocks_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    row_no = (F.col("earlier_records") + F.col("place")).alias("row_no")
    field_values = csv_text.split_fields(F.col("record")).alias("field_values")
    return (
        blocks_df.select("*", F.posexplode_outer("records").alias("place", "record"))
        .select(*passthrough_columns, row_no, field_values)
        .filter(F.col("row_no") > 0)
    )


def _inspect_files(blocks_df: DataFrame) -> DataFrame:
    """Summarize each fetched block and attach the scan result aggregated over its whole file."""
    offset_window = Window.partitionBy("file_path").orderBy("start")
    file_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_metadata = {
        "size_bytes": F.max("end").over(file_window),
        "earlier_records": F.sum("all_records").over(offset_window)
        - F.col("all_records"),
        "own_records": F.col("all_records"),
    }
    file_summary = {
        "all_records": F.sum("all_records").over(file_window),
        "first_record": F.first("first_record", ignorenulls=True).over(file_window),
        "most_fields": F.max("most_fields").over(file_window),
        "open_quote": F.bool_or("open_quote").over(file_window),
        "decodable": F.bool_and("decodable").over(file_window),
        "problem": F.min("problem").over(file_window),
    }
    summaries_df = blocks_df.withColumns(_block_summary_columns()).drop("records")
    return (
        _with_scan_result(summaries_df.withColumns(block_metadata | file_summary))
        # Generate IDs after the last shuffle so that task retries cannot cause collisions.
        .withColumn("block_id", F.monotonically_increasing_id())
        .withColumn("file_id", F.min("block_id").over(file_window))
        .select(
            "file_id",
            "file_path",
            "start",
            "end",
            *block_metadata,
            *_SCAN_RESULT_COLUMNS,
        )
    )


def _block_summary_columns() -> dict[str, Column]:
    records = F.col("records")
    return {
        "decodable": records.isNotNull(),
        "all_records": F.array_size(records).cast("long"),
        "first_record": F.get(records, 0),
        "most_fields": F.array_max(F.transform(records, csv_text.field_count)),
        "open_quote": csv_text.has_unclosed_quote(F.try_element_at(records, F.lit(-1))),
    }


def _with_scan_result(summaries_df: DataFrame) -> DataFrame:
    header = F.col("first_record")
    has_extra_fields = F.col("most_fields") > csv_text.field_count(header)
    status = (
        F.when(F.col("problem").isNotNull(), F.col("problem"))
        .when(~F.col("decodable"), "undecodable")
        .when(header.isNull(), "empty")
        .when(F.col("open_quote") | has_extra_fields, "malformed")
        .otherwise(STATUS_OK)
    )
    is_readable = F.col("status") == STATUS_OK
    return summaries_df.withColumn("status", status).withColumns(
        {
            "header_names": F.when(is_readable, csv_text.split_fields(header)),
            "record_count": F.when(is_readable, F.col("all_records") - 1),
        }
    )


def _filter_by_file_ids(df: DataFrame, only: DataFrame | None) -> DataFrame:
    if only is None:
        return df
    return df.join(
        broadcast_if_small(mark_as_subset(only, only.select("file_id"))),
        "file_id",
        "left_semi",
    )
