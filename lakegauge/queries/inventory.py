"""Queries for lake inventory, drift and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.names import is_csv_path
from lakegauge.lake import COLUMN_HASH_KEY
from lakegauge.operators import drift, duplicates, formats, inventory
from lakegauge.sources.connection import compute_request_coverage
from lakegauge.sources.tables import read_landed_lake, read_stored_files, read_table
from lakegauge.toolkit.scratch import resolve_output_folder, store


def scan_connection(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each crawl request and return its location, encoding and file coverage."""
    size = F.octet_length("file_bytes").alias("size_bytes")
    files = read_table(spark, folder, "lake_files").select("file_path", size)
    return compute_request_coverage(read_table(spark, folder, "crawl_requests"), files)


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return `employees` with all missing-value markers replaced by null."""
    return inventory.normalize_nulls(read_table(spark, folder, "employees"))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a valid, unique name to every header entry, including blanks and duplicates."""
    return inventory.header_names(read_landed_lake(spark, folder))


def column_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the lake to one row per record and file column, including nulls."""
    cells = read_landed_lake(spark, folder).cells()
    return cells.drop(*COLUMN_HASH_KEY).withColumnRenamed("value", "cell_value")


def union_table_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Union each table's files by column name and write the names to `<output>/columns`."""
    lake = read_landed_lake(spark, folder)
    store(lake.table_layouts(), f"{resolve_output_folder(spark, output)}/columns")
    return lake.aligned_records().drop("table_columns")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's columns, records, and records that do not match its header."""
    return inventory.summarize_file_shapes(read_landed_lake(spark, folder))


def lake_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize size and completeness per table, per schema and overall."""
    return inventory.lake_summary(read_landed_lake(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find files whose header differs from that of their table's previous file."""
    return drift.detect_schema_drift(read_landed_lake(spark, folder))


def renamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that appear to have been renamed since their table's previous file."""
    return drift.detect_renamed_columns(read_landed_lake(spark, folder))


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose type or null rate changed between consecutive files."""
    return drift.profile_drift(read_landed_lake(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate records in every table, within and across its files."""
    return duplicates.duplicate_records(read_landed_lake(spark, folder))


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate files and pair each with its original."""
    return duplicates.find_duplicate_files(read_table(spark, folder, "lake_files"))


def overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that duplicate records of earlier files, flagging fully redundant ones."""
    return duplicates.find_overlapping_exports(read_landed_lake(spark, folder))


def table_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose records are mostly contained in another table, such as stale backups."""
    return duplicates.find_duplicate_tables(read_landed_lake(spark, folder))


def wrong_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV files that are misparsed because they are semicolon-, tab- or pipe-delimited."""
    files = read_stored_files(spark, folder).filter(is_csv_path(F.col("file_path")))
    return formats.detect_wrong_delimiters(files)
