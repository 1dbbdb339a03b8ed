"""Tests for metrics collected while a DataFrame is materialized."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakegauge.toolkit import measured
from lakegauge.toolkit.measured import materialize_lookup, materialize_with_metrics
from lakegauge.toolkit.sizing import (
    fits_broadcast,
    is_known_broadcastable,
    mark_as_subset,
)
from tests.helpers import get_job_ids, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@pytest.fixture
def rows(spark):
    return spark.range(1000).withColumn(
        "text", F.when(F.col("id") > 0, F.lit("é" * 100))
    )


@pytest.mark.parametrize("patience", [measured.PATIENCE_SECONDS, 0])
def test_metrics_are_exact_even_if_metrics_event_is_lost(rows, monkeypatch, patience):
    monkeypatch.setattr(measured, "PATIENCE_SECONDS", patience)
    table, metrics = materialize_with_metrics(rows, "test", ids=F.sum("id"))
    assert metrics.asDict() == {
        "rows": 1000,
        "bytes": 16 * 1000 + 200 * 999,
        "ids": 499_500,
    }
    assert sorted(table.collect()) == rows.collect()


def test_metrics_are_zero_for_empty_input(rows):
    empty_join = rows.join(rows.groupBy("id").count().filter("count > 1"), "id")
    for empty_df in (rows.limit(0), rows.filter("id < 0"), empty_join):
        table, metrics = materialize_with_metrics(empty_df, "test", most=F.max("id"))
        assert set(metrics) == {0} and table.isEmpty()


def test_retried_task_is_counted_once(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    flaky_df = spark.range(50_000).mapInArrow(fail_once, "id long")
    table, metrics = materialize_with_metrics(flaky_df, "test")
    assert metrics.rows == table.count() == 50_000


def test_broadcast_check_after_write_triggers_no_extra_job(spark, rows):
    def write_and_check_broadcast():
        table = materialize_lookup(rows, "test")
        assert fits_broadcast(table) and fits_broadcast(
            mark_as_subset(table, table.select("id"))
        )

    assert len(get_job_ids(spark, write_and_check_broadcast)) == 1


def test_subset_of_table_too_large_to_broadcast_is_measured_separately(spark, rows):
    table = materialize_lookup(rows, "test")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        ids, texts = (
            mark_as_subset(table, table.select(name)) for name in table.columns
        )
        assert not is_known_broadcastable(table) and not is_known_broadcastable(ids)
        assert fits_broadcast(ids) and not fits_broadcast(texts)
