"""Tests for the built-in queries against independent reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from lakegauge.queries.registry import QUERIES
from lakegauge.queries.sql import build_standalone_sql, list_sql_queries
from tests.awkward import write_empty_tables
from tests.helpers import (
    MAX_CONCURRENT_QUERIES,
    assert_matches_duckdb,
    assert_queries_correct,
    assert_query_correct,
)

# These have no single correct result, so their tests inject known cases to detect.
OPEN_ENDED_QUERIES = {
    "file_anomaly_scores",
    "pii_named_entities",
    "profile_partner_files",
    "redact_text_cells",
}


@pytest.fixture(scope="module")
def awkward_result(request, spark, awkward_tables):
    """Yield a result lookup for the edge-case tables. Selected queries run once, in a thread pool."""

    def run_query(name):
        df = QUERIES[name](spark, awkward_tables)
        rows = df.collect()
        assert rows, "the awkward tables should give every query something to find"
        return SimpleNamespace(columns=df.columns, collect=lambda: rows)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {name: pool.submit(run_query, name) for name in names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in OPEN_ENDED_QUERIES]
)
def test_query_matches_brute_force_reference(awkward_result, awkward_tables, name):
    assert_query_correct(name, awkward_result(name), awkward_tables)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_reference(awkward_result, awkward_tables, name):
    assert_matches_duckdb(
        awkward_result(name), build_standalone_sql(name), awkward_tables
    )


def test_queries_are_correct_on_realistic_tables(spark, small_tables):
    names = [
        "profile_tables",
        "overlap_report",
        "composite_foreign_keys",
        "profile_warehouse",
    ]
    assert_queries_correct(spark, names, small_tables)


def test_queries_handle_empty_tables(spark, awkward_tables, tmp_path):
    names = [
        "lake_summary",
        "profile_dataframes",
        "overlap_report",
        "minimal_keys",
        "table_load_order",
        "column_clusters",
        "pii_classifier",
        "recrawl_upsert",
    ]
    assert_queries_correct(
        spark, names, write_empty_tables(tmp_path, like=Path(awkward_tables))
    )
