"""Ingestion jobs that separate valid data from rejected files and quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.names import is_table_path
from lakegauge.lake import Lake
from lakegauge.operators.conformance import check_records
from lakegauge.sinks.documents import write_json_rows
from lakegauge.sources.connection import Connection
from lakegauge.sources.csv_files import TreeScan
from lakegauge.sources.listing import (
    filter_csv_files,
    find_inaccessible_folders,
    table_files,
)
from lakegauge.sources.manifest import read_manifest
from lakegauge.sources.tables import write_table
from lakegauge.toolkit.ordering import with_row_number
from lakegauge.toolkit.scratch import materialize, scratch_scope


def scan_folder(
    spark: SparkSession,
    connection: Connection,
    output: str,
    encoding: str | None = None,
) -> TreeScan:
    """Validate every `.csv` file under a connection's folder and return the scan.

    Rejected files and inaccessible folders are listed, with reasons, in `<output>/rejects`.
    `encoding` overrides the connection type's default encoding.
    """
    tree = connection.tree()
    listing = tree.list_files(spark)
    scan = TreeScan(tree, filter_csv_files(listing), encoding or connection.encoding)
    write_json_rows(
        scan.rejects().union(find_inaccessible_folders(listing)), f"{output}/rejects"
    )
    return scan


def scan_tables(spark: SparkSession, connection: Connection, output: str) -> TreeScan:
    """Scan every file whose path matches schema/table/file, regardless of extension.

    `<output>/rejects` lists unreadable files and files at any other depth (status `stray`).
    """
    tree = connection.tree()
    listing = tree.list_files(spark)
    scan = TreeScan(tree, table_files(listing), connection.encoding)
    misplaced_files = listing.filter(
        F.col("problem").isNull() & ~is_table_path(F.col("file_path"))
    )
    skipped = find_inaccessible_folders(listing).union(
        misplaced_files.select("file_path", F.lit("stray"))
    )
    write_json_rows(scan.rejects().union(skipped), f"{output}/rejects")
    return scan


def land_folder(spark: SparkSession, connection: Connection, output: str) -> None:
    """Parse a connection's CSV files once into the Parquet tables used by the built-in queries.

    Writes `landed_files` and `landed_rows` to `output`, plus `manifest_lines` if there is a
    manifest. All files share one `landed_at` timestamp and are numbered in path order.
    """
    with scratch_scope(spark):
        if connection.manifest_path:
            manifest = read_manifest(spark, connection.tree(connection.manifest_path))
            write_table(manifest, output, "manifest_lines")
        lake = scan_folder(spark, connection, output).lake()
        files = materialize(
            with_row_number(lake.files, ["file_path"], "file_no"), "files"
        )
        id_columns = {"file_id": F.col("file_no")}
        landing_columns = {
            "header_names": F.col("column_names"),
            "landed_at": F.localtimestamp(),
        }
        records = lake.records_with(files.select("file_id", "file_no"))
        write_table(records.withColumns(id_columns), output, "landed_rows")
        write_table(
            files.withColumns(id_columns | landing_columns), output, "landed_files"
        )


def quarantine_records(lake: Lake, manifest: DataFrame, output: str) -> DataFrame:
    """Validate a lake's records against the manifest and return the invalid ones.

    A single pass writes each record, with its raw fields, to exactly one of two partitions:
    `<output>/outcome=accepted` or `<output>/outcome=quarantined`.
    """
    outcome = F.when(F.col("accepted"), "accepted").otherwise("quarantined")
    checked = (
        check_records(lake, manifest).withColumn("outcome", outcome).drop("accepted")
    )
    checked.write.partitionBy("outcome").parquet(output, mode="errorifexists")
    stored = checked.sparkSession.read.schema(checked.schema).parquet(output)
    return stored.filter(F.col("outcome") == "quarantined").drop("outcome")
