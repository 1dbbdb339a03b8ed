"""Tests for the output and shuffle volume of the pairwise column overlap report."""

import gzip
from pathlib import Path

from pyspark.sql import functions as F

from lakegauge.queries.registry import QUERIES
from lakegauge.toolkit.joins import left_join_sparse
from tests.helpers import NO_BROADCAST_CONF, count_shuffled_rows, settings


def test_report_is_compressed_and_contains_all_blocks_in_order(
    spark, awkward_tables, output
):
    blocks = sorted(QUERIES["overlap_report"](spark, awkward_tables, output).collect())
    gzipped = b"".join(
        part.read_bytes() for part in sorted(Path(output, "report").glob("part-*"))
    )
    expected_text = "".join(f"\n{row.report_block}\n" for row in blocks)
    assert len(gzipped) < len(expected_text) / 5
    assert gzip.decompress(gzipped).decode() == expected_text


def test_sparse_left_join_keeps_unmatched_rows_without_shuffling_them(spark):
    pairs, rows = spark.range(50_000), []
    matches = spark.range(0, 60_000, 500).withColumn("m", F.col("id") + 1)
    with settings(spark, NO_BROADCAST_CONF):
        joined = left_join_sparse(pairs, matches, ["id"])
        assert count_shuffled_rows(spark, lambda: rows.extend(joined.collect())) < 1000
    assert sorted(rows) == [(i, None if i % 500 else i + 1) for i in range(50_000)]
