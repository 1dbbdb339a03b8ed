"""Tests for record-level jobs: typed tables, the change feed and data subject search."""

from datetime import date, datetime

import pytest

from lakegauge import Connection
from lakegauge.operators.foreign_keys import LINK
from lakegauge.plans import subject_search
from lakegauge.plans.change_feed import publish_change_feed
from lakegauge.plans.subject_search import find_subject_records
from lakegauge.plans.typed_tables import TypedTables
from lakegauge.sources.tables import SCHEMAS
from lakegauge.toolkit import joins
from tests.helpers import (
    assert_query_correct,
    assert_same_rows,
    read_documents,
    count_shuffled_rows,
    create_test_lake,
    write_tree,
)


def test_typed_tables_load_with_small_partitions(
    spark, awkward_tables, awkward_tree, output
):
    tables = TypedTables(spark, output)
    tables.load(Connection.local(awkward_tree), cells_per_part=100)
    column_stats = tables.catalog().drop("stored_name", "location")
    assert_query_correct("load_typed_tables", column_stats, awkward_tables)


def test_typed_table_is_readable_standalone_and_load_is_idempotent(
    spark, tmp_path, output
):
    files = {
        "s/t/a.csv": "id,ID\n01,2024-02-29\n",
        "s/t/b": "id,x y\nNA,1e999\n",
        "stray.csv": "a\n",
    }
    connection = Connection.local(write_tree(tmp_path / "lake", files))
    tables = TypedTables(spark, output)
    tables.load(connection)
    load_dir = tables.load(connection)
    assert read_documents(f"{load_dir}/rejects") == [
        {"file_path": "stray.csv", "status": "stray"}
    ]
    assert_same_rows(
        tables.catalog().select("column_name", "stored_name", "record_count"),
        [("id", "c0_id", 2), ("ID", "c1_id", 2), ("x y", "c2_x_y", 2)],
    )
    table = spark.read.parquet(tables.catalog().first().location)
    assert [dtype for _, dtype in table.dtypes] == [
        "string",
        "bigint",
        "int",
        "date",
        "double",
    ]
    assert_same_rows(
        table,
        [
            ("s/t/a.csv", 1, 1, date(2024, 2, 29), None),
            ("s/t/b", 1, None, None, float("inf")),
        ],
    )


def test_change_feed_includes_record_values_and_reports_unreadable_files(spark, output):
    timestamp = datetime(2025, 1, 1)
    old = {"s/t/a": b"id,v\n1,x\n2,y\n", "s/t/b": b"id,v\n2,y\n", "s/u/a": b"id\n7\n"}
    new = {"s/t/a": b"v,id,w\nx,1,NA\nz,2,\n", "s/u/a": b'id\n"7\n'}
    files = spark.createDataFrame(
        [(p, timestamp, old[p]) for p in old], SCHEMAS["lake_files"]
    )
    put_events = [
        (i, path, "put", timestamp, timestamp, new[path]) for i, path in enumerate(new)
    ]
    change_events = spark.createDataFrame(put_events * 2, SCHEMAS["lake_changes"])
    feed = publish_change_feed(files, change_events, output)
    assert_same_rows(
        feed,
        [
            ("s", "t", "lost", "s/t/a", 2, 2, 1, [("id", "2"), ("v", "y")]),
            ("s", "t", "gained", "s/t/a", 2, 0, 1, [("id", "2"), ("v", "z")]),
            ("s", "u", "lost", "s/u/a", 1, 1, 0, [("id", "7")]),
        ],
    )
    assert read_documents(f"{output}/rejects") == [
        {"file_path": "s/u/a", "status": "malformed"}
    ]


def test_subject_search_follows_foreign_keys_from_parent_to_child_only(spark, output):
    lake = create_test_lake(
        spark,
        {
            "s/sites/f": [["site"], ["north"], ["south"]],
            "s/staff/f": [
                ["code", "badge", "site"],
                ["E1", 71, "north"],
                ["E2", 72, "north"],
                ["E3", 73, "south"],
            ],
            "s/doors/f": [["badge", "note"], [71, "NA"], [71], [72], [73]],
        },
    )
    actual = find_subject_records(
        lake, spark.createDataFrame([("E1",), ("e2",), (None,)]), output
    )
    assert_same_rows(
        actual.select("subject", "table_name", "row_no", "hops", "field_values"),
        [
            ("E1", "staff", 1, 0, ["E1", "71", "north"]),
            ("E1", "doors", 1, 1, ["71", None]),
            ("E1", "doors", 2, 1, ["71", None]),
        ],
    )


@pytest.mark.parametrize(
    "is_small", [True, False], ids=["small frontier", "large frontier"]
)
def test_unrelated_records_are_not_shuffled(spark, output, monkeypatch, is_small):
    def fits_broadcast(df):
        return is_small or not {"subject", "value"} & set(df.columns)

    monkeypatch.setattr(joins, "fits_broadcast", fits_broadcast)
    staff = [["code", "badge"], *([f"E{i}", i] for i in range(5000))]
    doors = [["badge"], *([i % 5000] for i in range(10_000))]
    lake = create_test_lake(spark, {"s/staff/f": staff, "s/doors/f": doors})
    links = spark.createDataFrame([("s", "doors", "badge", "staff", "badge")], LINK)
    subjects = spark.createDataFrame([("E7",)])
    shuffled_rows = count_shuffled_rows(
        spark, lambda: find_subject_records(lake, subjects, output, links)
    )
    assert spark.read.parquet(output).count() == 3 and 0 < shuffled_rows < 300


def test_subject_search_traverses_long_cycle_across_two_tables(
    spark, output, monkeypatch
):
    monkeypatch.setattr(subject_search, "SINGLE_HOPS", 1)
    records = [[i, (i - 1) % 24, "E1" if i == 0 else None] for i in range(24)]
    header = ["id", "after", "owner"]
    lake = create_test_lake(
        spark, {"s/a/f": [header, *records[::2]], "s/b/f": [header, *records[1::2]]}
    )
    foreign_keys = [("s", "a", "after", "b", "id"), ("s", "b", "after", "a", "id")]
    subjects = spark.createDataFrame([("E1",)])
    links = spark.createDataFrame(foreign_keys, LINK)
    actual = find_subject_records(lake, subjects, output, links)
    assert_same_rows(
        actual.selectExpr("int(field_values[0])", "hops"), zip(range(24), range(24))
    )
