"""Build a change feed of the records added to or removed from each table by file changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import is_table_path, parent_folder
from lakegauge.lake import TABLE_KEY, field_at
from lakegauge.operators.changes import is_put, get_latest_events
from lakegauge.operators.duplicates import digest
from lakegauge.sinks.documents import write_json_rows
from lakegauge.sources.csv_files import StoredScan
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize, scratch_scope, store

_SIDES = ("before", "after")


def publish_change_feed(files: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """Compare the tables in `files` before and after applying `events`, and return the diff.

    A record's `content` is its non-null values keyed by column name, so reordering a header,
    changing null markers or moving a record to another file is not a change. An update appears as
    one removal and one addition. `<output>/feed` contains one row per table and content whose count
    changed, with the location of the first matching record on the side with the higher count.
    `<output>/rejects` lists the new files that are unreadable.

    Only tables with a change event are read. Content is shuffled only for records in changed files;
    all other records are counted by digest.
    """
    path = F.col("file_path")
    with scratch_scope(files.sparkSession):
        latest_events = materialize(
            get_latest_events(events.filter(is_table_path(path))), "winners"
        )
        changed_folders = latest_events.select(
            parent_folder(path).alias("folder")
        ).distinct()
        files_with_folder = files.select(
            "file_path", "file_bytes", parent_folder(path).alias("folder")
        )
        old_scan = StoredScan(
            join_lookup(
                files_with_folder,
                changed_folders,
                ["folder"],
                ["file_path"],
                "left_semi",
            )
        )
        new_scan = StoredScan(
            latest_events.filter(is_put()).select("file_path", "file_bytes")
        )
        write_json_rows(new_scan.rejects(), f"{output}/rejects")

        changed_files = latest_events.select("file_path", F.lit(True).alias("changed"))
        records = _digest_records(
            old_scan, changed_files, before=F.lit(True), after=F.isnull("changed")
        ).union(
            _digest_records(
                new_scan, changed_files, before=F.lit(False), after=F.lit(True)
            )
        )
        return store(_diff_records(records), f"{output}/feed")


def _digest_records(
    scan: StoredScan, changed_files: DataFrame, **side_flags: Column
) -> DataFrame:
    """Return each record's digest and before/after flags, plus `content` if its file changed."""

    def to_named_value(name: Column, position: Column) -> Column:
        value = field_at(position)
        return F.when(
            value.isNotNull(), F.struct(name.alias("column_name"), value.alias("value"))
        )

    lake = scan.lake()
    headers = lake.files.select("file_id", "file_path", *TABLE_KEY, "column_names")
    content = F.sort_array(F.array_compact(F.transform("column_names", to_named_value)))
    return (
        lake.records_with(
            headers.join(changed_files, "file_path", "left").withColumns(side_flags)
        )
        .withColumn("content", content)
        .select(
            *TABLE_KEY,
            digest(F.to_json("content")).alias("digest"),
            F.when(F.col("changed"), F.col("content")).alias("content"),
            F.struct("file_path", "row_no").alias("place"),
            *_SIDES,
        )
    )


def _diff_records(records: DataFrame) -> DataFrame:
    count_increased = F.col("rows_after") > F.col("rows_before")
    return (
        records.groupBy(*TABLE_KEY, "digest")
        .agg(
            *(F.count_if(side).alias(f"rows_{side}") for side in _SIDES),
            *(
                F.min(F.when(F.col(side), F.col("place"))).alias(side)
                for side in _SIDES
            ),
            F.first("content", ignorenulls=True).alias("content"),
        )
        .filter("rows_before != rows_after")
        .withColumn("change_kind", F.when(count_increased, "gained").otherwise("lost"))
        .withColumn(
            "place", F.when(count_increased, F.col("after")).otherwise(F.col("before"))
        )
        .select(
            *TABLE_KEY, "change_kind", "place.*", "rows_before", "rows_after", "content"
        )
    )
