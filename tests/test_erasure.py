"""Tests for copying a lake with data subjects' records erased. All subjects are fictional."""

import pytest

from lakegauge.operators.foreign_keys import LINK
from lakegauge.plans.subject_erasure import erase_subjects
from lakegauge.sources.tables import read_landed_lake
from lakegauge.toolkit import joins
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    count_shuffled_rows,
    settings,
    create_test_lake,
)

FILES = {
    "s/staff/f": [
        ["code", "badge"],
        ["E1", 71],
        ["E2", 72],
        ["E3", 73, "E1 in a surplus field"],
    ],
    "s/trips/f": [
        ["trip", "badge", "with"],
        ["a", 71],
        ["b", 71, "E2"],
        ["c", 73, "NA"],
    ],
    "s/bills/closed": [["trip"], ["a"], ["b"], ["b"], [None]],
    "s/bills/open": [["trip"], ["a"], ["c"]],
    "s/planned/f": [["badge"]],
}
LINKS = [
    ("s", "trips", "badge", "staff", "badge"),
    ("s", "bills", "trip", "trips", "trip"),
]


def test_retains_held_records_and_the_records_they_reference(spark, output):
    lake = create_test_lake(spark, FILES)
    links = spark.createDataFrame(LINKS, LINK)
    orphan_records = spark.createDataFrame([(99, 1, ["E1"])], lake.records.schema)
    lake = lake.with_records(lake.records.union(orphan_records))
    subjects = spark.createDataFrame([("E1",), ("E2",), ("E2",), ("unknown",), (None,)])
    summary = erase_subjects(
        lake, subjects, output, lake.files.filter("file_name = 'open'"), links
    )
    assert_same_rows(
        summary.drop("schema_name"),
        [
            ("staff", 3, 1, 0, 1, 2),
            ("trips", 3, 1, 0, 1, 2),
            ("bills", 6, 3, 1, 0, 3),
            ("planned", 0, 0, 0, 0, 0),
        ],
    )
    assert_same_rows(
        read_landed_lake(spark, output).records,
        [
            (1, 1, ["E1", "71"]),
            (1, 3, ["E3", "73"]),
            (2, 1, ["a", "71"]),
            (2, 3, ["c", "73", "NA"]),
            (3, 4, [None]),
            (4, 1, ["a"]),
            (4, 2, ["c"]),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/outcomes").groupBy("subject", "outcome").count(),
        [
            ("E1", "erased", 4),
            ("E1", "held", 1),
            ("E1", "referenced", 2),
            ("E2", "erased", 4),
        ],
    )


def test_empty_subject_list_retains_all_records(spark, output):
    lake = create_test_lake(spark, FILES)
    links = spark.createDataFrame(LINKS, LINK)
    summary = erase_subjects(
        lake, spark.createDataFrame([], "code string"), output, links=links
    )
    assert_same_rows(summary.groupBy().sum("record_count", "kept_records"), [(12, 12)])


@pytest.mark.parametrize(
    "filter_words, most_moved", [(joins.FILTER_WORDS, 1500), (1, 21_500)]
)
def test_sparse_anti_join_removes_rows_with_bounded_shuffle(
    spark, monkeypatch, filter_words, most_moved
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    df = spark.range(20_000).selectExpr("nullif(id, 1) AS key")
    excluded_df = df.filter("key % 100 = 0 OR key IS NULL")
    retained_keys = []
    with settings(spark, NO_BROADCAST_CONF):
        result_df = joins.anti_join_sparse(df, excluded_df, ["key"])
        shuffled_rows = count_shuffled_rows(
            spark, lambda: retained_keys.extend(key for (key,) in result_df.collect())
        )
    assert sorted(key or 1 for key in retained_keys) == [
        key for key in range(20_000) if key % 100
    ]
    assert 0 < shuffled_rows < most_moved
