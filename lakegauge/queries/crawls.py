"""End-to-end crawls over a lake whose files are stored as bytes in a table, usually `lake_files`."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators.changes import (
    filter_puts_and_deletes,
    apply_change_events,
    split_into_batches,
)
from lakegauge.operators.profile import profile_files
from lakegauge.plans.change_feed import publish_change_feed
from lakegauge.plans.overlap_catalog import OverlapCatalog
from lakegauge.plans.profile_catalog import ProfileCatalog
from lakegauge.plans.profile_crawl import FILE_PROFILE_COLUMNS
from lakegauge.plans.requests import answer_requests
from lakegauge.sinks.documents import write_json_rows
from lakegauge.sources.dialects import SniffedScan
from lakegauge.sources.tables import read_declarations, read_stored_files, read_table
from lakegauge.toolkit.scratch import resolve_output_folder
from lakegauge.toolkit.sizing import spread


def process_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process every request in `crawl_requests` and summarize each result."""
    return answer_requests(
        read_table(spark, folder, "crawl_requests"),
        read_stored_files(spark, folder),
        read_declarations(spark, folder),
        resolve_output_folder(spark, output),
    )


def recrawl_upsert(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Profile the lake into `<output>/catalog`, then merge `lake_changes` in batches."""
    catalog = ProfileCatalog(spark, f"{resolve_output_folder(spark, output)}/catalog")
    catalog.load(read_stored_files(spark, folder))
    for events in split_into_batches(
        read_table(spark, folder, "lake_changes"), batches
    ):
        catalog.apply_changes(events)
    return catalog.profiles()


def recrawl_overlap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load column overlaps into `<output>/catalog`, apply `lake_changes` and return the diff."""
    files = read_stored_files(spark, folder)
    events = read_table(spark, folder, "lake_changes")
    catalog = OverlapCatalog(spark, f"{resolve_output_folder(spark, output)}/catalog")
    catalog.load(files)
    catalog.update(
        1, apply_change_events(files, events), changed=filter_puts_and_deletes(events)
    )
    return catalog.changes(1)


def record_change_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return inserts and deletes caused by `lake_changes`; full records go to `<output>/feed`."""
    files = read_stored_files(spark, folder)
    events = read_table(spark, folder, "lake_changes")
    return publish_change_feed(
        files, events, resolve_output_folder(spark, output)
    ).drop("content")


def profile_partner_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Profile `partner_files`, detecting each delimiter and encoding; see `<output>/rejects`."""
    scan = SniffedScan(spread(read_table(spark, folder, "partner_files"), "file_path"))
    write_json_rows(scan.rejects(), f"{resolve_output_folder(spark, output)}/rejects")
    return profile_files(scan.lake()).select(
        *FILE_PROFILE_COLUMNS, "delimiter", "encoding"
    )
