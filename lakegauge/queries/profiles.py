"""Column profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.lake import COLUMN_KEY, FILE_COLUMN_KEY, TABLE_KEY, Lake
from lakegauge.operators import distributions, formats, profile, warehouse
from lakegauge.operators.profile import STATISTICS
from lakegauge.sinks.documents import build_profile_document, write_documents
from lakegauge.sources.tables import read_landed_lake, read_tables, read_warehouse
from lakegauge.toolkit.scratch import resolve_output_folder, store


def data_type(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of every file column from all of its values."""
    return profile.describe_files(read_landed_lake(spark, folder)).select(
        *FILE_COLUMN_KEY, "data_type"
    )


def column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct and null counts per file column, and flag primary key candidates."""
    profiles = profile.profile_files(read_landed_lake(spark, folder))
    return profiles.select(
        *FILE_COLUMN_KEY, "distinct_row_count", "null_row_count", "primary_key"
    )


def column_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag file columns that are all numeric, all alphabetic or fixed-length, with their widths."""
    flags = ["all_numeric", "all_alphabet", "is_length_uniform", "type_length"]
    return profile.describe_files(read_landed_lake(spark, folder)).select(
        *FILE_COLUMN_KEY, *flags
    )


def is_date_column(spark: SparkSession, folder: str) -> DataFrame:
    """Flag file columns that contain dates, datetimes or times."""
    profiles = profile.describe_files(read_landed_lake(spark, folder))
    return profiles.select(*FILE_COLUMN_KEY, "is_date_column", "date_kind")


def infer_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that contain dates in a common format, and return each column's format."""
    return formats.infer_date_formats(read_landed_lake(spark, folder))


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all profile statistics, with one row per file column."""
    profiles = profile.profile_files(read_landed_lake(spark, folder))
    return profiles.select(
        *FILE_COLUMN_KEY, *COLUMN_KEY, "column_count", "record_count", *STATISTICS
    )


def profile_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each file's profile as a JSON document, also written to `<output>/documents`."""
    output = resolve_output_folder(spark, output)
    documents = profile.nested_file_profiles(read_landed_lake(spark, folder)).select(
        "file_id",
        *TABLE_KEY,
        "column_count",
        "record_count",
        build_profile_document().alias("profile_doc"),
    )
    documents = store(documents, f"{output}/profiles")
    write_documents(documents, "profile_doc", f"{output}/documents")
    return documents


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each table, computing types, counts and keys across all of its files."""
    profiles = profile.profile_tables(read_landed_lake(spark, folder))
    return profiles.select(
        *COLUMN_KEY, "column_no", "record_count", "file_count", *STATISTICS
    )


def profile_dataframes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the wide string tables `employees` and `timecards` without converting to CSV."""
    lake = Lake.of_tables(read_tables(spark, folder, ["employees", "timecards"]))
    columns = ["table_name", "column_name", "column_no", "record_count", *STATISTICS]
    return profile.profile_files(lake).select(*columns)


def profile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the counts, keys and text patterns of the warehouse's typed columns."""
    return warehouse.profile_typed_tables(read_warehouse(spark, folder))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values of every column."""
    return distributions.top_values(read_landed_lake(spark, folder))


def value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's five most frequent value patterns, to identify codes and outliers."""
    return distributions.top_patterns(read_landed_lake(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact range, mean and quartiles of every numeric column."""
    return distributions.numeric_summary(read_landed_lake(spark, folder))


def type_breakers(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the outlier values that prevent a column from being inferred as numeric or date."""
    return distributions.find_type_outliers(read_landed_lake(spark, folder))
