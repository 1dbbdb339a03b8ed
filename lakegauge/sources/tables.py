"""Read and write Parquet tables stored as `<name>.parquet` in a single folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegauge.lake import Lake
from lakegauge.sources.manifest import parse_declarations
from lakegauge.toolkit.sizing import spread

RECORDS_PER_STRIPE = 512
WAREHOUSE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)

SCHEMAS = {
    "lake_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "lake_changes": """
        change_id long, file_path string, change_type string,
        changed_at timestamp_ntz, logged_at timestamp_ntz, file_bytes binary""",
    "landed_files": """
        file_id long, schema_name string, table_name string, file_name string,
        header_names array<string>, landed_at timestamp_ntz""",
    "landed_rows": "file_id long, row_no long, field_values array<string>",
    "manifest_lines": """
        line_no long, schema_name string, table_name string, column_name string,
        data_type string, type_length string, date_format string, date_time_format string""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a new table, selecting and casting columns to match its declared schema."""
    typed_df = df.to(StructType.fromDDL(SCHEMAS[name]))
    typed_df.write.parquet(f"{folder}/{name}.parquet", mode="errorifexists")


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}


def read_landed_lake(spark: SparkSession, folder: str) -> Lake:
    """Read a `Lake` from the loader's `landed_files` and `landed_rows` tables."""
    lake = Lake.landed(
        *read_tables(spark, folder, ["landed_files", "landed_rows"]).values()
    )
    stripe_id = F.floor(F.col("row_no") / RECORDS_PER_STRIPE)
    return Lake(
        lake.files, spread(lake.records, "file_id", stripe_id), lake.record_counts
    )


def read_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read whole files as bytes from `lake_files`, partitioned for parsing."""
    return spread(read_table(spark, folder, "lake_files"), "file_path")


def read_declarations(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the manifest stored in `manifest_lines`."""
    return parse_declarations(read_table(spark, folder, "manifest_lines"))


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the typed tables of the order warehouse."""
    return read_tables(spark, folder, WAREHOUSE_TABLES)
