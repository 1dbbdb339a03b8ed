"""Filter and aggregate a file listing with columns `file_path`, `size_bytes` and `problem`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import is_csv_path, is_table_path, parse_table_path
from lakegauge.lake import TABLE_KEY


def filter_csv_files(listing: DataFrame) -> DataFrame:
    """Return the `.csv` files at any depth, with schema and table names parsed from their paths."""
    path = F.col("file_path")
    files_df = listing.filter(F.col("problem").isNull() & is_csv_path(path))
    return files_df.withColumns(parse_table_path(path)).select(
        "file_path", *TABLE_KEY, "size_bytes"
    )


def table_files(listing: DataFrame) -> DataFrame:
    """Return the files whose paths have the exact form schema/table/file, with any extension."""
    path = F.col("file_path")
    files_df = listing.filter(F.col("problem").isNull() & is_table_path(path))
    return files_df.withColumns(parse_table_path(path)).drop("problem")


def build_table_inventory(listing: DataFrame) -> DataFrame:
    """Return the sorted names, count and total size of the non-empty files in each table."""
    return (
        table_files(listing)
        .filter(F.col("size_bytes") > 0)
        .groupBy(*TABLE_KEY)
        .agg(
            F.sort_array(F.collect_list("file_name")).alias("file_names"),
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


def find_inaccessible_folders(listing: DataFrame) -> DataFrame:
    """Return `file_path` and `status` for each folder that could not be listed."""
    failed_df = listing.filter(F.col("problem").isNotNull())
    return failed_df.select("file_path", F.col("problem").alias("status"))
