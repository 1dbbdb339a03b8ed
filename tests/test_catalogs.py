"""Tests for persisted tables under interrupted writes, retries and replayed batches."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakegauge import Connection
from lakegauge.operators.changes import apply_change_events, split_into_batches
from lakegauge.plans.overlap_catalog import OverlapCatalog
from lakegauge.plans.profile_catalog import ProfileCatalog
from lakegauge.sinks.batch_table import BatchTable, latest_by, summed_by
from lakegauge.sources.tables import read_table
from tests.brute_force import raw
from tests.brute_force.data import load
from tests.helpers import assert_same_rows, write_tree

COUNTS_SCHEMA = "key string, total long"


def counts(spark, **totals):
    return spark.createDataFrame(totals.items(), COUNTS_SCHEMA)


def simulate_interrupted_write(table_dir):
    """Delete the last batch's _SUCCESS marker to simulate a crash just before commit."""
    (max(Path(table_dir).glob("batch-*")) / "_SUCCESS").unlink()


def test_batch_commit_is_atomic_and_idempotent(spark, output):
    table = BatchTable(spark, output, COUNTS_SCHEMA, summed_by(["key"]))
    assert table.read().isEmpty()
    table.commit(0, counts(spark, a=1))
    table.commit(1, counts(spark, a=10, b=10))
    simulate_interrupted_write(output)
    with pytest.raises(PySparkException, match="lost"):
        table.commit(1, counts(spark, a=1).filter(F.raise_error("lost").isNull()))
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        table.commit(1, counts(spark, a=10, b=10))
    assert_same_rows(table.read(), [("a", 11), ("b", 10)])


@pytest.mark.parametrize(
    ("merge", "now", "earlier"), [(summed_by, 15, 6), (latest_by, 5, 3)]
)
def test_snapshots_reduce_files_read_without_changing_results(
    spark, output, merge, now, earlier
):
    table = BatchTable(
        spark, output, COUNTS_SCHEMA, merge(["key"]), batches_per_snapshot=2
    )
    table.commit(0, counts(spark, old=7))
    for batch_no in range(1, 6):
        table.commit(batch_no, counts(spark, a=batch_no))
    assert_same_rows(table.read(), [("old", 7), ("a", now)])
    assert_same_rows(table.read(before=4), [("old", 7), ("a", earlier)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_resumed_crawl_processes_only_remaining_files(
    spark, awkward_tables, tmp_path, output
):
    data = load(awkward_tables)
    connection = Connection.local(write_tree(tmp_path / "lake", raw.contents(data)))
    paths = sorted(raw.filter_csv_files(raw.contents(data)))
    assert (
        ProfileCatalog(spark, output).crawl(connection, 10, max_batches=2)
        == len(paths) - 20
    )
    simulate_interrupted_write(output)
    write_tree(
        connection.folder, dict.fromkeys(paths[:10], "would,show\nif read again\n")
    )

    catalog = ProfileCatalog(spark, output)
    assert [catalog.crawl(connection), catalog.crawl(connection)] == [0, 0]
    assert_same_rows(catalog.profiles().drop("change_id"), raw.process_table(data))
    expected_files = [
        (*row, 1 if row[0] in paths[:10] else 2) for row in raw.catalog_files(data)
    ]
    assert_same_rows(catalog.files(), expected_files)


def test_handles_out_of_order_and_duplicate_change_events(
    spark, awkward_tables, output
):
    catalog = ProfileCatalog(spark, output)
    catalog.load(read_table(spark, awkward_tables, "lake_files"))
    first_batch, second_batch = split_into_batches(
        read_table(spark, awkward_tables, "lake_changes"), 2, "changed_at"
    )
    for change_events in (first_batch, second_batch, first_batch):
        catalog.apply_changes(change_events)
    assert_same_rows(catalog.profiles(), raw.recrawl_upsert(load(awkward_tables)))


def test_incremental_update_matches_full_crawl_after_interruption(
    spark, awkward_tables, output
):
    files, change_events = (
        read_table(spark, awkward_tables, name)
        for name in ("lake_files", "lake_changes")
    )
    catalog = OverlapCatalog(spark, output)
    data = load(awkward_tables)
    catalog.load(files)
    catalog.update(1, files.limit(1), change_events)
    simulate_interrupted_write(output)
    for _ in range(2):
        catalog.update(1, apply_change_events(files, change_events), change_events)
    recomputed_rows = raw.build_overlap_rows(raw.apply_lake_changes(data))
    assert_same_rows(
        catalog.comparisons(), [row[:5] + row[6:] for row in recomputed_rows]
    )
    assert_same_rows(catalog.changes(1), raw.recrawl_overlap(data))
