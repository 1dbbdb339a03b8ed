"""Lake inventory: headers, file shapes and completeness metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import literal_column
from lakegauge.functions.values import null_if_missing
from lakegauge.lake import FILE_COLUMN_KEY, TABLE_KEY, Lake
from lakegauge.toolkit.scratch import materialize


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace null tokens with nulls in every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_missing(literal_column(name)) for name in string_columns}
    )


def header_names(lake: Lake) -> DataFrame:
    """Return the `raw_name` and resolved `column_name` of each header field in a landed lake."""
    raw_name = F.get("header_names", F.col("column_no")).alias("raw_name")
    return lake.file_columns().select(*FILE_COLUMN_KEY, raw_name, "column_name")


def summarize_file_shapes(lake: Lake) -> DataFrame:
    """Count each file's columns, records, and records with too few or too many fields."""
    width_counts = lake.records.groupBy(
        "file_id", F.size("field_values").alias("width")
    ).count()
    width_diff = F.col("width") - F.col("column_count")
    return (
        lake.files.withColumn("column_count", F.size("column_names"))
        .join(width_counts, "file_id", "left")
        .groupBy("file_id", *TABLE_KEY, "column_count")
        .agg(
            F.zeroifnull(F.sum("count")).alias("record_count"),
            F.sum(F.when(width_diff < 0, F.col("count")).otherwise(0)).alias(
                "short_records"
            ),
            F.sum(F.when(width_diff > 0, F.col("count")).otherwise(0)).alias(
                "long_records"
            ),
        )
    )


def lake_summary(lake: Lake) -> DataFrame:
    """Summarize the size and null rate of a landed lake at table, schema and lake grain."""
    non_null_counts = lake.file_values().groupBy(*FILE_COLUMN_KEY).count()
    non_null_cells = (
        non_null_counts.join(lake.files, "file_id")
        .filter(F.col("column_no") < F.size("column_names"))
        .groupBy("file_id")
        .agg(F.sum("count").alias("filled_cells"))
    )
    cell_count = F.col("record_count") * F.col("column_count")
    file_stats = lake.sized_files().join(non_null_cells, "file_id", "left")
    table_stats = file_stats.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum(cell_count).alias("cell_count"),
        F.sum(cell_count - F.zeroifnull("filled_cells")).alias("null_cells"),
        F.max("landed_at").alias("last_landed_at"),
    )
    table_stats = materialize(table_stats, "tables")

    def aggregate_at(grain: str, group_keys: list[str]) -> DataFrame:
        count_columns = ["file_count", "record_count", "cell_count", "null_cells"]
        totals = table_stats.groupBy(*group_keys).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        return totals.select(
            F.lit(grain).alias("grain"),
            *(
                name if name in group_keys else F.lit("").alias(name)
                for name in TABLE_KEY
            ),
            *count_columns,
            F.try_divide("null_cells", "cell_count").alias("null_share"),
            "last_landed_at",
        )

    # Unlike a rollup, this still returns a row of zeros for an empty lake.
    return (
        aggregate_at("table", TABLE_KEY)
        .union(aggregate_at("schema", ["schema_name"]))
        .union(aggregate_at("lake", []))
    )
