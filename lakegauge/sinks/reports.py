"""Writers for human-readable text reports and editable CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from lakegauge.functions.numbers import decimal_text
from lakegauge.lake import TABLE_KEY
from lakegauge.sources.manifest import FIELDS
from lakegauge.toolkit.sizing import get_shuffle_partitions

# The layout of one comparison in the overlap report.
REPORT_BLOCK_TEMPLATE = """\
comparison_count:%d
First Table :%s
Second Table:%s
column 1:%s
column 2:%s
Forward Matching percentage :%s
Reverse Matching percentage :%s"""

# CSV headers for the PII label report.
LABEL_HEADERS = {"column_name": "Column Name", "pii_label": "PII Label"}


def format_report_blocks(comparisons_df: DataFrame) -> DataFrame:
    """Format each numbered comparison as a `report_block` of seven labelled lines."""
    report_block = F.format_string(
        REPORT_BLOCK_TEMPLATE,
        "comparison_count",
        "first_table",
        "second_table",
        "column1",
        "column2",
        decimal_text(F.col("forward_matching")),
        decimal_text(F.col("reverse_matching")),
    )
    return comparisons_df.select("comparison_count", report_block.alias("report_block"))


def write_report(
    comparisons_df: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write each block after a blank line. Part files sorted by name are in comparison order."""
    blocks_df = format_report_blocks(comparisons_df.orderBy("comparison_count"))
    lines_df = blocks_df.select(F.concat(F.lit("\n"), "report_block"))
    lines_df.write.mode("errorifexists").text(path, compression=compression)


def write_manifest(
    manifest_df: DataFrame, sort_columns: Sequence[str], path: str
) -> None:
    """Write declared columns as CSV part files, which `read_manifest` reads in sorted order."""
    fields = (
        F.col(name).alias(name.upper())
        for name in FIELDS
        if name in manifest_df.columns
    )
    _with_lossless_csv_options(
        manifest_df.orderBy(*sort_columns).select(*fields).write
    ).option("quoteAll", True).csv(path)


def write_labels(labels_df: DataFrame, path: str) -> None:
    """Write PII labels as CSV, partitioned by schema and table."""
    num_partitions = get_shuffle_partitions(labels_df.sparkSession)
    sorted_df = labels_df.repartition(num_partitions, *TABLE_KEY).sortWithinPartitions(
        *TABLE_KEY, "column_no"
    )
    columns = (F.col(name).alias(header) for name, header in LABEL_HEADERS.items())
    _with_lossless_csv_options(
        sorted_df.select(*TABLE_KEY, *columns).write.partitionBy(*TABLE_KEY)
    ).csv(path)


def _with_lossless_csv_options(writer: DataFrameWriter) -> DataFrameWriter:
    """Override Spark's CSV defaults, which trim values and escape quotes with a backslash."""
    return writer.mode("errorifexists").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
