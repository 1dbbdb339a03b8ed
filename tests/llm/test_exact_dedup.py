"""Test exact deduplication against a reference that groups by text instead of by hash."""

import pytest

from lakegauge.llm import queries
from lakegauge.llm.corpus import filter_kept_documents
from lakegauge.llm.exact_dedup import find_exact_duplicates
from lakegauge.llm.sql import get_report_sql
from tests.helpers import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_matches_duckdb,
    assert_same_rows,
    largest_partition_fraction,
    settings,
)
from tests.llm.helpers import EDGE_CASE_ROWS, create_corpus, sha256, split_words

ROWS = [
    (3, "a b"),
    (2, "ab "),
    (1, "ab"),
    (4, "Ab"),
    (5, "a b"),
    (None, "a\nb"),
    *EDGE_CASE_ROWS,
]


def brute_force(rows):
    dedup_keys = ["".join(split_words(text)) for _, text in rows]
    for row, key in zip(rows, dedup_keys):
        group = [
            other_row
            for other_row, other_key in zip(rows, dedup_keys)
            if other_key == key
        ]
        canonical_row = min(group, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0]))
        yield row[0], canonical_row[0], len(group), row == canonical_row, sha256(key)


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_groups_are_exact_even_if_all_hashes_collide(spark, hash_bytes):
    result_df = find_exact_duplicates(create_corpus(spark, ROWS), hash_bytes=hash_bytes)
    assert_same_rows(result_df.drop("text_hash"), brute_force(ROWS))


def test_whitespace_sensitive_matching(spark):
    result_df = find_exact_duplicates(
        create_corpus(spark, [(2, "a b"), (1, "a b"), (3, "ab")]), False
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3)])


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_corpus(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (3, None), (4, "")]
    )
    deduplicated_df = filter_kept_documents(docs, find_exact_duplicates(docs))
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, "a"), (None, "b"), (3, None)]
    )


def test_large_duplicate_group_does_not_skew_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "id doc_id", "string(if(id % 3 = 0, id, 0)) text"
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "24"},
    ):
        result_df = find_exact_duplicates(docs)
        assert largest_partition_fraction(result_df) < 0.25
        assert result_df.filter("keep_id = 0 AND group_size = 20001").count() == 20_001


def test_empty_corpus(spark):
    assert find_exact_duplicates(create_corpus(spark, [])).isEmpty()


def test_report_matches_duckdb(spark, medium_tables):
    report_df = queries.exact_dedup(spark, medium_tables)
    assert_matches_duckdb(report_df, get_report_sql("exact_dedup"), medium_tables)
