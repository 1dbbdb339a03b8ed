"""Crawl a folder tree of CSV files and publish a profile of every file."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.lake import COLUMN_KEY, TABLE_KEY
from lakegauge.operators.manifest import profile_declared_or_all, mark_unfiltered
from lakegauge.operators.profile import STATISTICS, nest_profiles, profile_files
from lakegauge.plans.ingest import scan_folder
from lakegauge.sinks.documents import build_response_document, write_documents
from lakegauge.sources.connection import Connection
from lakegauge.sources.manifest import read_manifest
from lakegauge.toolkit.scratch import scratch_scope, store

FILE_PROFILE_COLUMNS = [
    "file_path",
    "column_no",
    *COLUMN_KEY,
    "column_count",
    "record_count",
    *STATISTICS,
]
REQUESTED_PROFILE_COLUMNS = [
    "file_path",
    "entry_no",
    "filtered",
    *COLUMN_KEY,
    *STATISTICS,
]


def crawl_profiles(
    spark: SparkSession, connection: Connection, output: str
) -> DataFrame:
    """Profile each readable `.csv` file independently and return one row per file and column.

    If the connection has a manifest, only its declared columns are profiled, using the last
    matching file of each table, and the result has `REQUESTED_PROFILE_COLUMNS` instead of
    `FILE_PROFILE_COLUMNS`. If nothing matches, everything is profiled and `filtered` is false.

    Under `output`, `profiles` contains the rows as Parquet, `documents` one JSON document per file,
    and `rejects` the paths that could not be read.
    """
    with scratch_scope(spark):
        if connection.manifest_path:
            manifest = read_manifest(spark, connection.tree(connection.manifest_path))
            lake = scan_folder(spark, connection, output).lake()
            profiles = profile_declared_or_all(lake, manifest, last_by="file_path")
        else:
            profiles = mark_unfiltered(
                profile_files(scan_folder(spark, connection, output).lake())
            )
        profiles = store(
            profiles.select(*FILE_PROFILE_COLUMNS, "entry_no", "filtered"),
            f"{output}/profiles",
        )

    group_columns = [
        "file_path",
        *TABLE_KEY,
        "column_count",
        "record_count",
        "filtered",
    ]
    nested = nest_profiles(profiles, group_columns, order="entry_no")
    write_documents(nested, build_response_document(), f"{output}/documents")
    return profiles.select(
        REQUESTED_PROFILE_COLUMNS if connection.manifest_path else FILE_PROFILE_COLUMNS
    )
