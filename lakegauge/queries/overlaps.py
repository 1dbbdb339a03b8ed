"""Queries that measure value overlap between columns."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators import overlap, probes, warehouse
from lakegauge.sinks.reports import format_report_blocks, write_report
from lakegauge.sources.tables import read_landed_lake, read_table, read_warehouse
from lakegauge.toolkit.scratch import resolve_output_folder, store


def table_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the table pairs of an overlap run, with their cost and header similarity."""
    return overlap.table_pairs(read_landed_lake(spark, folder))


def column_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the column pairs that an overlap run compares, numbered as in its report."""
    return overlap.column_pairs(read_landed_lake(spark, folder))


def matching_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down into one overlap: return the timecards whose employee code is in `employees`."""
    timecards, employees = (
        read_table(spark, folder, name) for name in ("timecards", "employees")
    )
    return probes.matching_rows(timecards, "employee_code", employees, "employee_code")


def overlap_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Return one numbered text block per column pair, also written in order to `<output>/report`.

    The text is mostly repeated labels and can be larger than the lake, so it is gzipped by default.
    """
    output = resolve_output_folder(spark, output)
    comparisons = overlap.compare_columns(read_landed_lake(spark, folder))
    comparisons = store(comparisons, f"{output}/comparisons")
    write_report(comparisons, f"{output}/report", compression)
    return format_report_blocks(comparisons)


def overlap_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overlap of all column pairs with the same inferred type."""
    return overlap.compare_same_type(read_landed_lake(spark, folder))


def overlap_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the column pairs that share values, for lakes too wide for a full report."""
    return overlap.find_matching_columns(read_landed_lake(spark, folder))


def overlap_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overlap of warehouse columns with the same type to identify join keys."""
    return warehouse.compare_typed_tables(read_warehouse(spark, folder))


def overlap_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Find join keys that match only after normalizing padding, case or leading zeros."""
    return overlap.find_normalized_matches(read_landed_lake(spark, folder))


def best_column_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find each column's top three matches in other tables by value similarity."""
    return overlap.find_best_matches(read_landed_lake(spark, folder))


def find_joinable_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns in any schema that can be joined to `employees.employee_code`."""
    employees = read_table(spark, folder, "employees")
    return probes.joinable_columns(
        read_landed_lake(spark, folder), employees, "employee_code"
    )
