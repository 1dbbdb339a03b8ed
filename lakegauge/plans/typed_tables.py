"""Convert a lake of CSV files to typed Parquet tables, one per folder, and validate the output."""

import uuid
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY, Lake, collect_sorted_list, table_field
from lakegauge.operators.manifest import infer_manifest
from lakegauge.plans.ingest import scan_tables
from lakegauge.sinks import typed_parts
from lakegauge.sinks.batch_table import BatchTable
from lakegauge.sinks.typed_parts import LINEAGE_COLUMNS, STORED_TYPES
from lakegauge.sources.connection import Connection
from lakegauge.toolkit import storage
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize, scratch_scope

CELLS_PER_PART = 4_000_000

_STORAGE_TYPES = sorted(set(STORED_TYPES.values()))
_PART_KEYS = ["folder", "part"]
_CATALOG_SCHEMA = """
    schema_name string, table_name string, column_name string, column_no int, data_type string,
    record_count long, null_rows long, distinct_values long, max_file_path string, max_row_no long,
    stored_name string, location string, load_no long"""
_CELLS_SCHEMA = """
    folder string, column_no int, file_path string, row_no long,
    whole long, real double, text string"""

cloudpickle.register_pickle_by_value(typed_parts)


class TypedTables:
    """Typed Parquet tables from the latest committed load into `folder`.

    Each load writes a new set of tables and then commits its catalog. Readers never see a partial
    load, and reloading does not duplicate records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._catalog = BatchTable(spark, f"{folder}/catalog", _CATALOG_SCHEMA)

    def load(self, connection: Connection, cells_per_part: int = CELLS_PER_PART) -> str:
        """Load every table laid out as schema/table/file, casting columns to their narrowest types.

        Returns this load's folder; its `rejects` lists the misplaced and unreadable files.
        The load fails without committing if the row counts read back differ from the source files.
        """
        load_dir = f"{self._folder}/load-{uuid.uuid4().hex}"
        with scratch_scope(self._spark):
            lake = scan_tables(self._spark, connection, load_dir).lake()
            layouts = materialize(_build_table_layouts(lake, cells_per_part), "layouts")
            destination = storage.resolve_arrow_path(self._spark, f"{load_dir}/tables")
            parts = materialize(_write_parts(lake, layouts, destination), "parts")
            cells = parts.repartition(
                self._spark.sparkContext.defaultParallelism
            ).mapInArrow(partial(typed_parts.read_cells, *destination), _CELLS_SCHEMA)
            load_no = self._catalog.next_batch_no()
            location = F.concat(F.lit(f"{load_dir}/tables/"), "folder")
            entries = _reconcile_columns(layouts, cells)
            self._catalog.commit(
                load_no,
                entries.withColumns({"location": location, "load_no": F.lit(load_no)}),
            )
        return load_dir

    def catalog(self) -> DataFrame:
        """Return one row per table column, with its type and statistics of the stored data.

        Any Parquet reader can open a table at its `location`. Columns are stored under their
        portable `stored_name`, alongside each record's `file_path` and `row_no`.
        """
        is_latest = F.col("load_no") == self._catalog.next_batch_no() - 1
        return self._catalog.read().filter(is_latest).drop("load_no")


def _build_table_layouts(lake: Lake, cells_per_part: int) -> DataFrame:
    """Return each table's `folder`, `parts` count, `columns` and column numbers by storage type."""

    def sanitize_name(name: str) -> Column:
        return F.substring(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), 1, 40)

    stored_name = F.concat(
        F.lit("c"), "column_no", F.lit("_"), sanitize_name("column_name")
    )
    column = F.struct(
        "column_no", "column_name", "data_type", stored_name.alias("stored_name")
    )
    columns_by_type = (
        F.sort_array(
            F.collect_list(F.when(F.col("kind") == storage_type, F.col("column_no")))
        ).alias(f"{storage_type}_columns")
        for storage_type in _STORAGE_TYPES
    )
    table_hash = F.substring(F.sha2(F.concat_ws("/", *TABLE_KEY), 256), 1, 16)
    cell_count = F.col("record_count") * F.size("columns")
    return (
        infer_manifest(lake)
        .withColumn("kind", F.col("data_type"))
        .replace(STORED_TYPES, subset=["kind"])
        .groupBy(*TABLE_KEY)
        .agg(
            collect_sorted_list(column, "column_no").alias("columns"), *columns_by_type
        )
        .join(lake.tables(), TABLE_KEY)
        .withColumn(
            "folder", F.concat_ws("-", table_hash, *map(sanitize_name, TABLE_KEY))
        )
        .withColumn("parts", F.floor(cell_count / cells_per_part) + 1)
    )


def _write_parts(lake: Lake, layouts: DataFrame, destination: tuple) -> DataFrame:
    """Cast all records and write them as part files. An empty table gets one empty part."""

    def cast_values(storage_type: str) -> Column:
        values = F.transform(
            f"{storage_type}_columns",
            lambda column_no: table_field(column_no).cast(storage_type),
        )
        return values.alias(f"{storage_type}_values")

    def write_part(records: pa.Table, layout: pa.Table) -> pa.Table:
        return typed_parts.write_part(*destination, records, layout)

    paths = lake.files.select("file_id", "file_path", *TABLE_KEY)
    file_layouts = paths.join(layouts.drop("columns"), TABLE_KEY)
    record_counts = lake.record_counts.toDF("file_id", "count")
    records = join_lookup(
        lake.placed_records,
        file_layouts.drop(*TABLE_KEY),
        ["file_id"],
        ["row_no"],
        key_counts=record_counts,
    )
    part = F.pmod(F.xxhash64(*LINEAGE_COLUMNS), "parts").alias("part")
    typed_records = records.select(
        "folder", part, *LINEAGE_COLUMNS, *map(cast_values, _STORAGE_TYPES)
    )
    part_numbers = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    targets = materialize(layouts.withColumn("part", part_numbers), "targets")
    cogrouped = typed_records.groupBy(*_PART_KEYS).cogroup(targets.groupBy(*_PART_KEYS))
    return cogrouped.applyInArrow(write_part, "folder string, name string")


def _reconcile_columns(layouts: DataFrame, cells: DataFrame) -> DataFrame:
    value_columns = ["whole", "real", "text"]
    has_value = (
        F.col("whole").isNotNull()
        | F.col("real").isNotNull()
        | F.col("text").isNotNull()
    )
    column_stats = (
        cells.groupBy("folder", "column_no", *value_columns)
        .agg(
            F.count("*").alias("rows"), F.min(F.struct(*LINEAGE_COLUMNS)).alias("first")
        )
        .groupBy("folder", "column_no")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum(F.when(~has_value, F.col("rows"))).alias("null_rows"),
            F.count_if(has_value).alias("distinct_values"),
            F.max(F.when(has_value, F.struct(*value_columns, "first")))["first"].alias(
                "greatest"
            ),
        )
    )
    mismatch_error = F.raise_error(
        F.concat_ws(" ", F.lit("Records were lost or doubled in"), *TABLE_KEY)
    )
    validated_count = F.when(
        F.col("stored_rows") == F.col("record_count"), F.col("stored_rows")
    )
    return (
        layouts.select(*TABLE_KEY, "folder", "record_count", F.inline("columns"))
        .join(column_stats, ["folder", "column_no"], "left")
        .fillna(0, ["stored_rows", "null_rows", "distinct_values"])
        .withColumn("record_count", validated_count.otherwise(mismatch_error))
        .withColumns(
            {f"max_{name}": F.col("greatest")[name] for name in LINEAGE_COLUMNS}
        )
    )
