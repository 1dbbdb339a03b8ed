"""Match the columns declared in a manifest against the columns present in a lake.

Name matching is case- and whitespace-sensitive, and null names never match. Matching only needs
headers, so it runs before any records are read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.traits import Trait, has_trait
from lakegauge.lake import (
    COLUMN_KEY,
    FILE_COLUMN_KEY,
    TABLE_KEY,
    Lake,
    explode_columns,
    collect_sorted_list,
)
from lakegauge.operators.profile import describe_tables, profile_files
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.measured import materialize_lookup
from lakegauge.toolkit.ordering import with_row_number
from lakegauge.toolkit.sizing import broadcast_if_small, mark_as_subset


def declared_tables(manifest: DataFrame) -> DataFrame:
    """Return one row per declared table, with its manifest lines collected in order as `columns`.

    `table_no` is 1-based and ordered by the schema's first line, then by the table's first line.
    """
    declaration = F.struct("column_name", "data_type", "type_length")
    valid_lines = manifest.dropna(subset=TABLE_KEY)
    tables = valid_lines.groupBy(*TABLE_KEY).agg(
        F.min("line_no").alias("table_line"),
        collect_sorted_list(declaration, "line_no").alias("columns"),
    )
    schemas = valid_lines.groupBy("schema_name").agg(
        F.min("line_no").alias("schema_line")
    )
    tables_with_schema_line = tables.join(schemas, "schema_name")
    numbered_tables = with_row_number(
        tables_with_schema_line, ["schema_line", "table_line"], "table_no"
    )
    return numbered_tables.select(*TABLE_KEY, "table_no", "columns")


def match_tables(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Count the declared and matched manifest lines for each file of a declared table."""
    declared_counts = manifest.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("declared_lines")
    )
    matched_counts = (
        lake.file_columns()
        .join(manifest.groupBy(*COLUMN_KEY).count(), COLUMN_KEY)
        .groupBy("file_id")
        .agg(F.sum("count").alias("matched_lines"))
    )
    return (
        lake.files.join(declared_counts, TABLE_KEY)
        .join(matched_counts, "file_id", "left")
        .fillna(0, ["matched_lines"])
        .select("file_id", *TABLE_KEY, "file_name", "declared_lines", "matched_lines")
    )


def match_columns(
    lake: Lake, manifest: DataFrame, last_by: str = "file_name"
) -> DataFrame:
    """Return one row per manifest line and file that contains the declared column.

    `entry_no` numbers each file's rows from 0 in manifest order. `is_last` flags the file selected
    to represent its table: the one with the greatest `last_by` among files with any match.
    """
    last_files = _last_file_per_table(lake, manifest, last_by).withColumn(
        "is_last", F.lit(True)
    )
    return (
        _number_entries(lake.files, manifest)
        .join(last_files, "file_id", "left")
        .select("line_no", "file_id", *COLUMN_KEY, "column_no", "entry_no", "is_last")
        .fillna(False, ["is_last"])
    )


def requested_columns(
    lake: Lake, manifest: DataFrame, last_by: str = "file_name"
) -> DataFrame:
    """Return the `file_id`, `column_no` and `entry_no` of each profile the manifest requests."""
    manifest_lines = mark_as_subset(manifest, manifest.select("line_no", *COLUMN_KEY))
    matches = join_lookup(lake.file_columns(), manifest_lines, COLUMN_KEY, ["file_id"])
    table_window = Window.partitionBy(*TABLE_KEY)
    # Spark applies the rank limit before the shuffle, so each task shuffles one file per table.
    file_rank = F.rank().over(table_window.orderBy(F.desc(last_by), F.desc("file_id")))
    last_file_matches = matches.withColumn("lateness", file_rank).filter("lateness = 1")
    entry_no = F.row_number().over(table_window.orderBy("line_no")) - 1
    requested = last_file_matches.select(*FILE_COLUMN_KEY, entry_no.alias("entry_no"))
    return materialize_lookup(requested, "requested")


def profile_requested(lake: Lake, requested: DataFrame) -> DataFrame:
    """Profile each requested column, using only the requested files."""
    return profile_files(lake.restricted_to(requested)).join(
        broadcast_if_small(requested), FILE_COLUMN_KEY
    )


def profile_declared_or_all(
    lake: Lake, manifest: DataFrame, last_by: str = "file_name"
) -> DataFrame:
    """Profile the manifest's columns, flagged as `filtered`, or all columns if none match."""
    requested = requested_columns(lake, manifest, last_by)
    if requested.isEmpty():
        return mark_unfiltered(profile_files(lake))
    return profile_requested(lake, requested).withColumn("filtered", F.lit(True))


def mark_unfiltered(profiles: DataFrame) -> DataFrame:
    """Mark profiles as unfiltered and number their entries in header order."""
    return profiles.withColumns(
        {"entry_no": F.col("column_no"), "filtered": F.lit(False)}
    )


def coverage(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Report whether each column is declared in the manifest, present in the lake, or both.

    Schemas with no files in this lake are excluded, since one manifest may cover several lakes.
    """
    declared_columns = (
        manifest.dropna(subset=COLUMN_KEY)
        .join(lake.files.select("schema_name").distinct(), "schema_name", "left_semi")
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("declared_lines"))
    )
    actual_columns = lake.table_columns().select(
        *COLUMN_KEY, F.col("file_count").alias("files_with_column")
    )
    file_counts = lake.files.groupBy(*TABLE_KEY).agg(F.count("*").alias("table_files"))
    count_columns = ["declared_lines", "files_with_column", "table_files"]
    is_declared = F.col("declared_lines") > 0
    status = (
        F.when(is_declared & (F.col("files_with_column") > 0), "matched")
        .when(is_declared & (F.col("table_files") > 0), "missing_column")
        .when(is_declared, "missing_table")
        .when(
            F.bool_or(is_declared).over(Window.partitionBy(*TABLE_KEY)),
            "undeclared_column",
        )
        .otherwise("undeclared_table")
    )
    return (
        declared_columns.join(actual_columns, COLUMN_KEY, "full")
        .join(file_counts, TABLE_KEY, "left")
        .fillna(0, count_columns)
        .select(*COLUMN_KEY, status.alias("status"), *count_columns)
    )


def infer_manifest(lake: Lake) -> DataFrame:
    """Infer the narrowest data type and length that fit all values of each column."""
    data_type = (
        F.when(has_trait(Trait.INT32), "INT")
        .when(has_trait(Trait.INT64), "BIGINT")
        .when(has_trait(Trait.INTEGER), "VARCHAR")
        .when(has_trait(Trait.NUMBER), "DOUBLE")
        .when(has_trait(Trait.TRUTH), "BOOLEAN")
        .otherwise(F.coalesce("date_kind", F.lit("VARCHAR")))
    )
    return describe_tables(lake).select(
        *COLUMN_KEY, "column_no", data_type.alias("data_type"), "type_length"
    )


def _number_entries(files: DataFrame, manifest: DataFrame) -> DataFrame:
    entry_no = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no")) - 1
    matches = explode_columns(files).join(
        manifest.select("line_no", *COLUMN_KEY), COLUMN_KEY
    )
    return matches.withColumn("entry_no", entry_no)


def _last_file_per_table(lake: Lake, manifest: DataFrame, last_by: str) -> DataFrame:
    last_file_id = F.max(F.struct(last_by, "file_id"))["file_id"].alias("file_id")
    matches = lake.file_columns().join(
        manifest.select(*COLUMN_KEY).distinct(), COLUMN_KEY
    )
    return matches.groupBy(*TABLE_KEY).agg(last_file_id).select("file_id")
