"""Tests for streaming jobs.

Each job receives two batches of input. The first is left uncommitted to force a replay on restart.
"""

import os
import re
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakegauge import Lake
from lakegauge.sources.tables import read_declarations, read_table
from lakegauge.streaming.changes import DailyChangeStream, FileCatalogStream
from lakegauge.streaming.file_profiles import FileProfileStream
from lakegauge.streaming.overlap import OverlapStream
from lakegauge.streaming.records import ColumnStatsStream, ManifestAlertStream
from lakegauge.streaming.runner import read_parquet_stream
from tests.brute_force import raw
from tests.brute_force.data import load
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_query_correct,
    assert_same_rows,
    settings,
    get_stage_metrics,
    write_tree,
)


def force_replay(job_dir):
    for commit_file in Path(job_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()


@pytest.fixture
def waves(spark, awkward_tables, tmp_path, output):
    """Stream a table in two batches of alternating rows, so that duplicates span batches."""

    def stream_batches(table_name):
        df = read_table(spark, awkward_tables, table_name)
        input_dir = str(tmp_path / table_name)
        for batch in (0, 1):
            if batch:
                force_replay(output)
            batch_df = df.filter(F.monotonically_increasing_id() % 2 == batch)
            batch_df.write.parquet(input_dir, mode="append")
            yield read_parquet_stream(spark, input_dir, df.schema)

    return stream_batches


def test_column_stats_with_rocksdb_state_and_no_broadcasts(
    spark, awkward_tables, output, waves
):
    files = read_table(spark, awkward_tables, "landed_files")
    with settings(spark, NO_BROADCAST_CONF):
        for records in waves("landed_rows"):
            query = ColumnStatsStream(spark, output).start(Lake.landed(files, records))
            query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state.customMetrics)
    assert_query_correct(
        "stream_column_stats", ColumnStatsStream(spark, output).read(), awkward_tables
    )


def test_column_stats_do_not_store_or_shuffle_duplicate_values(spark, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    job = ColumnStatsStream(spark, output)
    row_id = F.col("id")
    # Cover lengths below, at and above the digest size, with values differing only in their suffix.
    value = F.lpad((row_id % 100).cast("string"), (row_id % 3 + 15).cast("int"), "x")
    update_counts = []
    for _ in range(2):
        spark.range(30_000).select(value.alias("v")).write.parquet(
            input_dir, mode="append"
        )
        query = job.start(
            Lake.of_tables({"t": read_parquet_stream(spark, input_dir, "v string")})
        )
        query.awaitTermination()
        update_counts.append(query.lastProgress.stateOperators[0].numRowsUpdated)
    assert update_counts == [300, 0]
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert (
        sum(stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job_ids))
        < 3000
    )
    assert_same_rows(job.read(), [("", "t", "v", 60_000, 0, 300, 0, 15, 17)])


def test_manifest_alerts(spark, awkward_tables, output, waves):
    files = read_table(spark, awkward_tables, "landed_files")
    job = ManifestAlertStream(spark, output)
    manifest = read_declarations(spark, awkward_tables)
    for records in waves("landed_rows"):
        job.start(Lake.landed(files, records), manifest).awaitTermination()
    assert_query_correct("stream_manifest_alerts", job.read(), awkward_tables)


def test_file_catalog(spark, awkward_tables, output, waves):
    job = FileCatalogStream(spark, output)
    for change_events in waves("lake_changes"):
        job.load(read_table(spark, awkward_tables, "lake_files"))
        job.start(change_events).awaitTermination()
    assert_query_correct("stream_lake_catalog", job.read(), awkward_tables)


def test_daily_changes(spark, awkward_tables, output, waves):
    job = DailyChangeStream(spark, output)
    for change_events in waves("lake_changes"):
        job.start(change_events).awaitTermination()
    assert_query_correct("stream_change_windows", job.read(), awkward_tables)


def test_overlap(spark, awkward_tables, output, waves):
    job = OverlapStream(spark, output)
    for employees, timecards in zip(
        waves("employees"), waves("timecards"), strict=True
    ):
        job.start({"employees": employees, "timecards": timecards}).awaitTermination()
    assert_query_correct(
        "stream_overlap", job.read().drop("first_table", "second_table"), awkward_tables
    )


def test_overlap_updates_state_only_for_values_in_current_batch(
    spark, tmp_path, output
):
    job = OverlapStream(spark, output)
    input_dir = str(tmp_path / "inbox")
    for batch in range(3):
        spark.range(batch * 40_000, (batch + 1) * 40_000, 1, 1).write.parquet(
            input_dir, mode="append"
        )
    id_stream = read_parquet_stream(
        spark, input_dir, "id long", bytes_per_batch=1, state_partitions=2
    )
    query = job.start(
        {"plain": id_stream, "doubled": id_stream.selectExpr("2 * id AS id")}
    )
    query.awaitTermination()
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [state.numRowsUpdated for state in states] == [60_000, 80_000, 80_000]
    assert_same_rows(
        job.read().select("n1", "n2", "m", "m2"), [(120_000, 120_000, 60_000, 60_000)]
    )
    assert {path.name for path in Path(output).iterdir()} == {"checkpoint", "table"}


def test_overlap_reads_per_batch_do_not_grow_with_state(spark, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    batch_size = 100_000
    for batch in range(10):
        spark.range(batch * batch_size, (batch + 1) * batch_size, 1, 1).write.parquet(
            input_dir, mode="append"
        )
    id_stream = read_parquet_stream(
        spark, input_dir, "id long", bytes_per_batch=1, state_partitions=2
    )
    query = OverlapStream(spark, output).start({"one": id_stream, "other": id_stream})
    query.awaitTermination()
    bytes_read = Counter()
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
    for stage in get_stage_metrics(spark, job_ids):
        if batch := re.search(r"batch = (\d+)", stage.description().toString()):
            bytes_read[int(batch[1])] += stage.inputBytes() + stage.shuffleReadBytes()
    assert batch_size < bytes_read[9] < 1.1 * bytes_read[1]
    second_state, tenth_state = (
        query.recentProgress[batch].stateOperators[0] for batch in (1, 9)
    )
    assert (tenth_state.numRowsTotal, tenth_state.numRowsUpdated) == (
        10 * batch_size,
        batch_size,
    )
    for metric in ("GetCount", "TotalBytesRead", "TotalBytesReadThroughIterator"):
        assert (
            tenth_state.customMetrics[f"rocksdb{metric}"]
            <= 1.1 * second_state.customMetrics[f"rocksdb{metric}"]
        )


def test_file_profiles_include_very_old_and_hidden_files(
    spark, awkward_tables, tmp_path, output
):
    data = load(awkward_tables)
    files = list(raw.contents(data).items())
    root = write_tree(tmp_path / "a lake 100%", dict(files[::2]))
    job = FileProfileStream(spark, root, output)
    job.start().awaitTermination()
    force_replay(output)
    write_tree(root, dict(files[1::2]))
    for path, _ in files[1::2]:
        os.utime(Path(root, path), (86_400, 86_400))
    job.start().awaitTermination()
    assert_same_rows(job.catalog.profiles().drop("change_id"), raw.process_table(data))
    assert_same_rows(job.catalog.files().drop("run_no"), raw.catalog_files(data))


def test_running_stream_detects_new_files_when_all_are_hidden(spark, tmp_path, output):
    def wait_for_files(count):
        deadline = time.monotonic() + 120
        while job.catalog.files().count() < count and time.monotonic() < deadline:
            time.sleep(0.5)

    root = write_tree(tmp_path / "lake", {"s/t/a.csv": "a\n1\n"})
    job = FileProfileStream(spark, root, output)
    hidden_files = dict.fromkeys(
        ["s/t/_z.csv", "s/t/.h.csv", "s/_stage/y.csv"], "a\n1\n"
    )
    query = job.start("1 second")
    try:
        wait_for_files(1)
        write_tree(root, hidden_files)
        wait_for_files(4)
    finally:
        query.stop()
    write_tree(root, {"s/t/_later.csv": "a\n1\n"})
    job.start().awaitTermination()
    expected = [(path, "ok") for path in ["s/t/a.csv", *hidden_files, "s/t/_later.csv"]]
    assert_same_rows(job.catalog.files().select("file_path", "status"), expected)


def test_source_file_listing_is_not_tracked_on_driver(spark, tmp_path, output):
    paths = [f"s{i}/t/arrival.csv" for i in range(40)]
    root = write_tree(tmp_path / "lake", dict.fromkeys(paths, "a\n1\n"))
    job = FileProfileStream(spark, root, output)
    job.start(bytes_per_batch=80).awaitTermination()
    assert_same_rows(job.catalog.files().select("file_path"), zip(paths))
    assert len(list(Path(output).glob("table/batch-*"))) == 2
    source_log = "".join(
        log_file.read_text() for log_file in Path(output).glob("*/sources/0/[0-9]*")
    )
    assert source_log and "arrival.csv" not in source_log
