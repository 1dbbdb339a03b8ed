"""The data model: any number of files with arbitrary headers, represented by two DataFrames.

The column a value belongs to is stored as data rather than in the schema. A single query plan
therefore covers the whole lake and does not grow with the number of files, tables or columns.

Computed arrays are exploded with the outer variant and filtered afterwards. With a plain explode,
Spark would evaluate them two more times just to check that they are not empty.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.names import (
    literal_column,
    fill_blank_headers,
    deduplicate_names,
)
from lakegauge.functions.values import is_present, null_if_missing
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.measured import materialize_lookup, materialize_with_metrics
from lakegauge.toolkit.placement import BucketPartitioning, Partitioning
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import (
    is_known_broadcastable,
    mark_as_subset,
    get_shuffle_partitions,
)

TABLE_KEY = ["schema_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
COLUMN_HASH_KEY = ["column_hash", "schema_hash"]
FILE_COLUMN_KEY = ["file_id", "column_no"]
CHECKS_PER_ROW = 64
MAX_INLINE_CHECKS = 1000
# Maximum cell count of a small schema. Each file counts as at least `FILE_CELLS` and at least its
# column count squared, which also bounds the number of files and column pairs in a small schema.
SCHEMA_CELLS = 200_000
FILE_CELLS = 200
MIN_GATHERED_CELLS = 100_000
BUCKET_CELLS = 2_000_000


def with_column_names(files: DataFrame) -> DataFrame:
    """Add `column_names`: `header_names` with blanks filled in and duplicates made unique."""
    filled = files.withColumn("column_names", fill_blank_headers(F.col("header_names")))
    return filled.withColumn("column_names", deduplicate_names(F.col("column_names")))


def with_column_id(columns: DataFrame) -> DataFrame:
    """Add `COLUMN_HASH_KEY`: two 64-bit hashes that form a surrogate key for `COLUMN_KEY`.

    Grouping, sorting and shuffling cells by the hashes is about a third cheaper than by the names.
    """
    return columns.withColumns(
        {
            "column_hash": F.xxhash64(*COLUMN_KEY),
            "schema_hash": F.xxhash64("schema_name"),
        }
    )


def explode_columns(files: DataFrame) -> DataFrame:
    """Explode `column_names` into one row per `column_no` and `column_name`."""
    position = F.posexplode_outer("column_names").alias("column_no", "column_name")
    return (
        files.select("*", position)
        .filter(F.col("column_no").isNotNull())
        .drop("column_names")
    )


def field_at(position: Column) -> Column:
    """Return a record's value at the given header position, or null if it is missing."""
    return null_if_missing(F.get("field_values", position))


def table_field(column_no: Column) -> Column:
    """Return the value of the given table column for a row of `placed_records`."""
    return field_at(F.get("positions", column_no))


def collect_sorted_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect a small group, such as the columns of one table, into a list sorted by `order_by`."""
    entry = F.named_struct(F.lit("place"), order_by, F.lit("item"), value)
    return F.sort_array(F.collect_list(entry))["item"]


@dataclass(frozen=True)
class Lake:
    """A set of files and their records. Files with the same schema and table name form a table.

    Attributes:
        files: One row per file, with at least `file_id`, `schema_name`, `table_name`, `file_name`
            and `column_names`.
        records: `file_id`, `row_no` and `field_values`, the raw text by header position. Missing
            fields are null; extra fields and records from unknown files are ignored.
        record_counts: `file_id` and `record_count`. Files without records may be absent.
        placement: How the records are partitioned.
        schema_parts: The sub-lakes that `gathered` split this lake into, if any.
    """

    files: DataFrame
    records: DataFrame
    record_counts: DataFrame
    placement: Partitioning = field(default_factory=Partitioning, kw_only=True)
    schema_parts: tuple[Lake, ...] | None = field(default=None, kw_only=True)

    @classmethod
    def landed(cls, files: DataFrame, records: DataFrame) -> Lake:
        """Build a lake from files already parsed into records; `files` has raw `header_names`."""
        return cls(with_column_names(files), records, _count_records(records))

    @classmethod
    def of_tables(cls, tables: Mapping[str, DataFrame], schema_name: str = "") -> Lake:
        """Treat each named DataFrame, batch or streaming, as a single-file table of strings."""
        if not tables:
            raise ValueError("At least one table is needed")
        dfs = list(tables.values())
        headers = pa.table(
            {
                "file_id": pa.array(range(len(dfs)), pa.int32()),
                "schema_name": [schema_name] * len(dfs),
                "table_name": list(tables),
                "file_name": list(tables),
                "header_names": [df.columns for df in dfs],
            }
        )
        records = [_table_to_records(df, file_id) for file_id, df in enumerate(dfs)]
        files = dfs[0].sparkSession.createDataFrame(headers)
        return cls.landed(files, reduce(DataFrame.union, records))

    def restricted_to(self, files: DataFrame) -> Lake:
        """Filter the lake to the `file_id`s in `files`."""
        file_ids = files.select("file_id").distinct()
        matched_files = self.files.join(file_ids, "file_id", "left_semi")
        return Lake(matched_files, self.records_with(file_ids), self.record_counts)

    def with_records(self, records: DataFrame) -> Lake:
        """Return a lake with the same files but different records, such as a sample or a stream."""
        records = records.select("file_id", "row_no", "field_values")
        return Lake(self.files, records, _count_records(records))

    def with_stored_columns(self) -> Lake:
        """Return this lake with `sized_columns` materialized, for reuse in a multi-step job.

        Otherwise, every use of `sized_columns` would recount all records.
        """
        columns = materialize_lookup(self.sized_columns(), "columns")
        return _LakeWithColumns(
            self.files,
            self.records,
            self.record_counts,
            columns,
            schema_parts=self.schema_parts,
        )

    def gathered(self) -> Lake:
        """Bucket small schemas, for jobs that compare values or scan the records repeatedly.

        The records of small schemas are shuffled once into a table bucketed by schema. All later
        processing of such a schema runs in a single task, however many files the lake has. Large
        schemas are not repartitioned, so they stay spread over many tasks. Tiny lakes are skipped.
        """
        if self.schema_parts is not None:
            return self
        width = F.greatest("column_count", F.lit(1)).cast("long")
        cells = F.col("cells")
        weight = F.greatest(
            F.col("record_count") * width, width * width, F.lit(FILE_CELLS)
        )
        is_small = cells <= SCHEMA_CELLS
        schemas, metrics = materialize_with_metrics(
            self.sized_files()
            .groupBy(_schema_hash())
            .agg(F.sum(weight).alias("cells")),
            "schemas",
            small_cells=F.sum(F.when(is_small, cells)),
            large_schemas=F.count_if(~is_small),
        )
        if metrics.small_cells <= MIN_GATHERED_CELLS:
            return replace(self, schema_parts=())

        files = self.files.select(F.struct("*").alias("file"), _schema_hash())
        files = materialize(
            join_lookup(files, schemas, ["schema_hash"], ["file.file_id"]), "files"
        )
        small_df = files.filter(is_small)
        large_df = files.filter(~is_small)
        bucket_keys = materialize_lookup(
            small_df.select("file.file_id", "schema_hash").distinct(), "homes"
        )
        spark = files.sparkSession
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = max(
            spark.sparkContext.defaultParallelism, metrics.small_cells // BUCKET_CELLS
        )
        bucketing = BucketPartitioning(("schema_hash",), min(num_buckets, max_buckets))
        records = bucketing.gather(
            self.records_with(bucket_keys), "records", ["file_id", "row_no"]
        )
        small_df = small_df.select("file.*")
        parts = [
            _BucketedSchemas(
                small_df, records, self.record_counts, bucket_keys, placement=bucketing
            )
        ]
        if metrics.large_schemas:
            large_lake = self.restricted_to(large_df.select("file.file_id"))
            parts.append(
                _LargeSchemas(
                    large_df.select("file.*"),
                    large_lake.records,
                    large_lake.record_counts,
                )
            )
        return replace(self, schema_parts=tuple(parts))

    def per_schema_part(self, func: Callable[[Lake], DataFrame]) -> DataFrame:
        """Union the results of `func` over `schema_parts`; `func` must not combine schemas."""
        return reduce(DataFrame.unionByName, map(func, self.schema_parts or [self]))

    def in_own_schemas(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows whose `schema_name` exists in this lake."""
        return df.join(
            self.files.select("schema_name").distinct(), "schema_name", "left_semi"
        )

    def parts(self) -> list[Lake]:
        """Split the lake into parts with disjoint files, partitioned for per-file aggregation.

        A source that knows its file sizes reads each small file in a single task. Spark can then
        group that part by file, or by any key within a file, without another shuffle.
        """
        return [self]

    def sized_files(self) -> DataFrame:
        """Return `files` with `column_count` and `record_count` added."""
        return self.files.join(self.record_counts, "file_id", "left").withColumns(
            {
                "column_count": F.size("column_names"),
                "record_count": F.zeroifnull("record_count"),
            }
        )

    def tables(self) -> DataFrame:
        """Return one row per table, with its `record_count`."""
        return (
            self.sized_files()
            .groupBy(*TABLE_KEY)
            .agg(F.sum("record_count").alias("record_count"))
        )

    def file_columns(self) -> DataFrame:
        """Explode `files` to one row per column, with a zero-based `column_no` and `column_name`."""
        return explode_columns(self.files)

    def table_columns(self) -> DataFrame:
        """Return one row per table column, with its hash key and the `file_count` containing it.

        `column_no` orders a table's columns by first appearance, with its files sorted by name.
        """
        first_seen_window = Window.partitionBy(*TABLE_KEY).orderBy(
            "first_seen", "column_name"
        )
        return (
            self.file_columns()
            .groupBy(*COLUMN_KEY)
            .agg(
                F.min(F.struct("file_name", "column_no")).alias("first_seen"),
                F.count("*").alias("file_count"),
            )
            .select(
                *COLUMN_KEY,
                (F.row_number().over(first_seen_window) - 1).alias("column_no"),
                "file_count",
            )
            .transform(with_column_id)
        )

    def sized_columns(self) -> DataFrame:
        """Return `table_columns` with each table's `record_count` added."""
        return self.table_columns().join(self.tables(), TABLE_KEY)

    def column_ids(self) -> DataFrame:
        """Return the `COLUMN_KEY` and `COLUMN_HASH_KEY` of each table column."""
        return with_column_id(self.file_columns().select(*COLUMN_KEY).distinct())

    def named(self, summaries: DataFrame, how: str = "inner") -> DataFrame:
        """Replace `COLUMN_HASH_KEY` with `COLUMN_KEY`. With `how="left"`, every column gets a row."""
        return (
            self.column_ids()
            .join(summaries, COLUMN_HASH_KEY, how)
            .drop(*COLUMN_HASH_KEY)
        )

    def records_with(self, file_lookup: DataFrame) -> DataFrame:
        """Inner join the records to `file_lookup` on `file_id`."""
        if self.schema_parts:
            output_columns = list(
                dict.fromkeys([*self.records.columns, *file_lookup.columns])
            )
            return self.per_schema_part(
                lambda part: part.records_with(file_lookup).select(output_columns)
            )
        counts = self.record_counts.withColumnRenamed("record_count", "count")
        return join_lookup(
            self.records, file_lookup, ["file_id"], ["row_no"], key_counts=counts
        )

    def join_tables(self, records: DataFrame, table_lookup: DataFrame) -> DataFrame:
        """Join rows of `placed_records` to all rows of `table_lookup` for the same table."""
        filtered_lookup = materialize_lookup(
            self.in_own_schemas(table_lookup), "tables"
        )
        counts = self.tables().withColumnRenamed("record_count", "count")
        return join_lookup(
            records,
            filtered_lookup,
            TABLE_KEY,
            ["file_id", "row_no"],
            key_counts=counts,
        )

    def cells(self) -> DataFrame:
        """Return one row per record and file column, with `COLUMN_KEY` and `COLUMN_HASH_KEY`.

        `value` is null for missing values.
        """
        return self._raw_cells.withColumn("value", null_if_missing(F.col("value")))

    def values(self) -> DataFrame:
        """Return the cells whose value is not missing."""
        return self._raw_cells.filter(is_present(F.col("value")))

    def value_counts(self, value_expr: Column | None = None) -> DataFrame:
        """Return `row_count` per `COLUMN_HASH_KEY` and distinct `value`, or `value_expr` if given."""
        value = "value" if value_expr is None else value_expr.alias("value")
        return (
            self.values()
            .groupBy(*COLUMN_HASH_KEY, value)
            .agg(F.count("*").alias("row_count"))
        )

    def file_values(self) -> DataFrame:
        """Return values keyed only by `file_id` and `column_no`, avoiding a join with `files`.

        Extra fields and unknown files are still included. They are dropped when an aggregate of
        the result is joined to the lake's columns.
        """
        fields = self.records.select(
            "file_id", F.posexplode_outer("field_values").alias("column_no", "value")
        )
        return fields.filter(is_present(F.col("value")))

    def cells_of(self, columns: DataFrame) -> DataFrame:
        """Return the cells of the given table columns, joined to each matching row of `columns`."""
        positions = (
            self.file_columns()
            .select(*FILE_COLUMN_KEY, *COLUMN_KEY)
            .join(columns, COLUMN_KEY)
        )
        return self.cells_at(positions)

    def cells_at(self, positions: DataFrame) -> DataFrame:
        """Return the cells at each `file_id` and `column_no` in `positions`, with that row's data.

        The requested positions are joined to the records as one array per file, so the cells are
        never joined or shuffled, and no cells are generated for other columns.
        """
        position_struct = F.struct(
            *(name for name in positions.columns if name != "file_id")
        )
        file_lookup = positions.groupBy("file_id").agg(
            F.collect_list(position_struct).alias("wanted")
        )
        record_key = [*self.placement.columns, "file_id", "row_no"]
        return (
            self.records_with(materialize_lookup(file_lookup, "positions"))
            .select(*record_key, "field_values", F.inline("wanted"))
            .withColumn("value", field_at(F.col("column_no")))
            .drop("field_values")
        )

    def table_layouts(self) -> DataFrame:
        """Return one row per table that has columns, with their ordered names in `table_columns`."""
        names = collect_sorted_list("column_name", "column_no").alias("table_columns")
        return self.table_columns().groupBy(*TABLE_KEY).agg(names)

    def aligned_records(self) -> DataFrame:
        """Return every record with `aligned_values` ordered to match its `table_columns`."""
        aligned = F.transform("positions", field_at).alias("aligned_values")
        record_key = [*self.placement.columns, "file_id", "row_no"]
        return self.placed_records.select(
            *record_key, *TABLE_KEY, "table_columns", aligned
        )

    def records_by_check(self, checks: DataFrame, weight: Column) -> DataFrame:
        """Join `placed_records` to all rows of `checks` for the same table.

        Each row of `checks` costs `weight` units of work per record. If a table's total weight is
        high, the records are first repartitioned across all tasks, even if there are few of them.
        """
        if self.schema_parts:
            materialized_checks = materialize(checks, "checks")
            return self.per_schema_part(
                lambda part: part.records_by_check(
                    part.in_own_schemas(materialized_checks), weight
                ).drop(*part.placement.columns)
            )
        checks, metrics = materialize_with_metrics(
            checks, "checks", weight=F.sum(weight)
        )
        table_weights = checks.groupBy(*TABLE_KEY).agg(F.sum(weight).alias("weight"))
        records = self.placed_records
        record_key = ["file_id", "row_no"]
        heavy_tables = table_weights.filter(F.col("weight") > MAX_INLINE_CHECKS)
        if metrics.weight > MAX_INLINE_CHECKS and not heavy_tables.isEmpty():
            records = records.repartition(
                get_shuffle_partitions(checks.sparkSession), *record_key
            )
        table_costs = table_weights.join(self.tables(), TABLE_KEY)
        table_costs = table_costs.withColumn(
            "count", F.col("weight") * F.col("record_count")
        )
        return join_lookup(
            records, checks, TABLE_KEY, record_key, key_counts=table_costs
        )

    @cached_property
    def placed_records(self) -> DataFrame:
        """Raw records with `positions`: each table column's index in the file, or -1 if absent."""
        table_columns = F.coalesce("table_columns", F.array().cast("array<string>"))
        positions = F.transform(
            table_columns,
            lambda name: (F.array_position("column_names", name) - 1).cast("int"),
        )
        layouts = self.files.join(self.table_layouts(), TABLE_KEY, "left").select(
            "file_id",
            *TABLE_KEY,
            table_columns.alias("table_columns"),
            positions.alias("positions"),
        )
        return self.records_with(materialize_lookup(layouts, "layouts"))

    @cached_property
    def _raw_cells(self) -> DataFrame:
        headers = self.files.select(
            "file_id",
            *TABLE_KEY,
            "column_names",
            F.xxhash64("schema_name").alias("schema_hash"),
            F.transform(
                "column_names", lambda name: F.xxhash64(*TABLE_KEY, name)
            ).alias("hashes"),
        )
        position = F.posexplode_outer("hashes").alias("column_no", "column_hash")
        cells = (
            self.records_with(headers)
            .select("*", position)
            .filter("column_hash IS NOT NULL")
        )
        return cells.select(
            "file_id",
            "row_no",
            *TABLE_KEY,
            "column_no",
            F.get("column_names", F.col("column_no")).alias("column_name"),
            *COLUMN_HASH_KEY,
            F.get("field_values", F.col("column_no")).alias("value"),
        )


@dataclass(frozen=True)
class _LakeWithColumns(Lake):
    columns: DataFrame

    def with_stored_columns(self) -> Lake:
        return self

    def sized_columns(self) -> DataFrame:
        return self.columns

    def table_columns(self) -> DataFrame:
        return self.columns.drop("record_count")

    def column_ids(self) -> DataFrame:
        return mark_as_subset(
            self.columns, self.columns.select(*COLUMN_KEY, *COLUMN_HASH_KEY)
        )


@dataclass(frozen=True)
class _BucketedSchemas(Lake):
    """Records bucketed by `schema_hash` and never reshuffled. `homes` maps files to that hash."""

    homes: DataFrame

    def records_with(self, file_lookup: DataFrame) -> DataFrame:
        keyed_lookup = file_lookup.drop("schema_hash").join(self.homes, "file_id")
        return self.placement.attach(self.records, keyed_lookup, ["file_id"])

    def join_tables(self, records: DataFrame, table_lookup: DataFrame) -> DataFrame:
        return self.placement.attach(
            records, table_lookup.select("*", _schema_hash()), TABLE_KEY[::-1]
        )

    def records_by_check(self, checks: DataFrame, weight: Column) -> DataFrame:
        return self.join_tables(self.placed_records, checks)


class _LargeSchemas(Lake):
    """Large schemas. A lookup too big to broadcast often fits once filtered to their files."""

    def records_with(self, file_lookup: DataFrame) -> DataFrame:
        if not is_known_broadcastable(file_lookup):
            file_lookup = file_lookup.join(
                self.files.select("file_id"), "file_id", "left_semi"
            )
        return super().records_with(file_lookup)


def _schema_hash() -> Column:
    return F.xxhash64("schema_name").alias("schema_hash")


def _count_records(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id").agg(F.count("*").alias("record_count"))


def _table_to_records(table: DataFrame, file_id: int) -> DataFrame:
    fields = F.array(*(literal_column(name).cast("string") for name in table.columns))
    row_no = (
        F.lit(None).cast("bigint")
        if table.isStreaming
        else F.monotonically_increasing_id()
    )
    return table.select(
        F.lit(file_id).alias("file_id"),
        row_no.alias("row_no"),
        fields.alias("field_values"),
    )
