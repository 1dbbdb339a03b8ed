"""Crawl a lake with a schema/table/file layout and report column overlap."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators.overlap import compare_columns
from lakegauge.plans.ingest import scan_tables
from lakegauge.sinks.reports import write_report
from lakegauge.sources.connection import Connection
from lakegauge.toolkit.scratch import scratch_scope, store


def crawl_overlap(
    spark: SparkSession, root: str | Connection, output: str
) -> DataFrame:
    """Compare every cross-table column pair within each schema and return one row per pair.

    A table consists of all readable files in its folder, regardless of extension. Under `output`,
    `comparisons` contains the rows as Parquet, `report` a text report, and `rejects` the files that
    are unreadable or at the wrong depth (status `stray`).
    """
    connection = root if isinstance(root, Connection) else Connection.local(root)
    with scratch_scope(spark):
        scan = scan_tables(spark, connection, output)
        comparisons = store(compare_columns(scan.lake()), f"{output}/comparisons")
    write_report(comparisons, f"{output}/report")
    return comparisons
