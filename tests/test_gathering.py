"""Tests for shuffle volume on many small schemas and one large one. All PII is synthetic."""

import pytest
from pyspark.sql import functions as F

from lakegauge import Lake
from lakegauge.operators import keys, overlap, probes
from lakegauge.operators.composite_links import composite_foreign_keys
from lakegauge.operators.foreign_keys import orphan_values
from lakegauge.operators.near_copies import find_near_duplicate_columns
from lakegauge.plans.joined_tables import JoinedTables
from lakegauge.plans.masked_lake import MaskedLake
from lakegauge.plans.subject_erasure import erase_subjects
from lakegauge.plans.subject_search import find_subject_records
from lakegauge.queries.privacy import pii_reach
from lakegauge.sources.tables import write_table
from tests.helpers import assert_same_rows, count_shuffled_rows, settings

SCHEMAS, PEOPLE = 20, 19 * 200 + 600
NUM_RECORDS = 3 * PEOPLE
HEADERS = {
    "people": ["id", "email", "row", "seat"],
    "visits": ["person", "row", "seat", "guest", "shouted"],
}


@pytest.fixture
def lake(spark, monkeypatch):
    """Yield a lake with two visits per person, a large first schema and no header broadcasts."""
    monkeypatch.setattr("lakegauge.lake.SCHEMA_CELLS", 5000)
    monkeypatch.setattr("lakegauge.lake.MIN_GATHERED_CELLS", 0)
    tables = [
        (f"s{i}", name, "f", HEADERS[name]) for i in range(SCHEMAS) for name in HEADERS
    ]
    files = spark.createDataFrame(
        [(file_id, *table) for file_id, table in enumerate(tables)],
        ["file_id", "schema_name", "table_name", "file_name", "header_names"],
    )
    seat_key = "'r' || (no div 10), 's' || (no % 10)"
    person = f"array('p' || no, no || '@example.com', {seat_key})"
    visit = (
        f"array('p' || no, {seat_key}, if(row_no = 0, 'nobody', 'p' || no), 'P' || no)"
    )
    records = (
        spark.range(len(tables))
        .selectExpr("id AS file_id", "if(id < 2, 600, 200) AS people")
        .selectExpr(
            "*", "explode(sequence(0, people * (1 + file_id % 2) - 1)) AS row_no"
        )
        .withColumn("no", F.expr("row_no % people"))
        .selectExpr(
            "file_id",
            "row_no",
            f"if(file_id % 2 = 0, {person}, {visit}) AS field_values",
        )
    )
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "2k"}):
        yield Lake.landed(files, records)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a job's output and a limit on shuffled rows per lake record."""

    def check_job(job, expected, shuffled_per_record=3):
        shuffled_rows = count_shuffled_rows(
            spark, lambda: assert_same_rows(job(), expected)
        )
        assert shuffled_rows < shuffled_per_record * NUM_RECORDS

    return check_job


def test_wide_tables_of_small_schemas_are_joined_within_partitions(
    spark, lake, check, output
):
    def count_joined_rows():
        tables = JoinedTables(spark, output)
        tables.publish(lake)
        person_no = "(row_no % if(file_id < 2, 600, 200))"
        is_match = (
            f"reached_row_no = {person_no} AND reached_values[0] = 'p' || {person_no}"
        )
        file_offset = F.col("file_id") - F.col("reached_file_id")
        return (
            tables.by_route()
            .groupBy("route_columns", file_offset, F.expr(is_match))
            .count()
        )

    check(count_joined_rows, [(["person"], 1, True, 2 * PEOPLE)])


def test_value_pairs_of_small_schemas_are_compared_within_partitions(lake, check):
    def summarize_foreign_keys(**limits):
        links = composite_foreign_keys(lake, **limits)
        return links.groupBy("child_table", "child_column1", "child_column2").sum(
            "child_pairs"
        )

    expected = [("visits", "row", "seat", PEOPLE)]
    check(summarize_foreign_keys, expected, shuffled_per_record=5)
    assert_same_rows(summarize_foreign_keys(unscreened_pairs=0), expected)


def test_subject_search_does_not_reshuffle_records_per_hop(spark, lake, check, output):
    subjects = spark.createDataFrame([("7@example.com",)])
    check(
        lambda: find_subject_records(lake, subjects, output)
        .groupBy("table_name", "hops")
        .count(),
        [("people", 0, SCHEMAS), ("visits", 1, 2 * SCHEMAS)],
    )


def test_erasure_steps_share_one_shuffle(spark, lake, check, output):
    def erase_and_count():
        report = erase_subjects(
            lake, spark.createDataFrame([("7@example.com",)]), output
        )
        return report.groupBy().sum("erased_records", "kept_records")

    check(erase_and_count, [(3 * SCHEMAS, NUM_RECORDS - 3 * SCHEMAS)])


def test_functional_dependencies_are_checked_within_partitions(lake, check):
    names = ["person", "shouted", "row", "seat"]
    check(
        lambda: keys.functional_dependencies(lake)
        .groupBy("determinant", "dependent")
        .count(),
        [(lhs, rhs, SCHEMAS) for lhs in names[:2] for rhs in names if lhs != rhs],
        shuffled_per_record=8,
    )


def test_composite_keys_are_checked_within_partitions(lake, check):
    check(
        lambda: keys.composite_keys(lake)
        .groupBy("table_name", "column1", "column2")
        .count(),
        [("people", "row", "seat", SCHEMAS)],
    )


def test_pii_labels_foreign_keys_and_masking_share_one_shuffle(
    spark, lake, check, output
):
    def mask_and_count():
        masked_lake = MaskedLake(spark, output)
        masked_lake.publish(lake, "made-up-secret")
        return masked_lake.records().groupBy("table_name", "masked_fields").count()

    check(mask_and_count, [("people", 1, PEOPLE), ("visits", 0, 2 * PEOPLE)])


def test_raw_and_normalized_values_are_compared_within_partitions(lake, check):
    check(
        lambda: overlap.find_normalized_matches(lake)
        .groupBy("column1", "column2")
        .count(),
        [("id", "shouted", SCHEMAS)],
    )


def test_probe_too_large_to_broadcast_shuffles_only_candidate_matches(
    spark, lake, check
):
    probe = spark.range(590, 1000).selectExpr("id || '@example.com' AS address")
    columns = [
        "schema_name",
        "column_name",
        "present_rows",
        "matched_rows",
        "shared_values",
    ]
    check(
        lambda: probes.joinable_columns(lake, probe, "address").select(columns),
        [("s0", "email", 600, 10, 10)],
        shuffled_per_record=0.5,
    )


def test_column_sketches_of_small_schemas_are_built_within_partitions(lake, check):
    in_all_schemas = [(name, SCHEMAS) for name in ("id", "person", "guest")]
    check(
        lambda: find_near_duplicate_columns(lake).groupBy("column_name").count(),
        [*in_all_schemas, ("email", SCHEMAS - 1), ("shouted", SCHEMAS - 1)],
        shuffled_per_record=2.5,
    )


def test_orphan_detection_does_not_reshuffle_records(lake, check):
    check(
        lambda: orphan_values(lake)
        .groupBy("child_column", "orphan_value")
        .sum("row_count"),
        [("guest", "nobody", SCHEMAS)],
    )


def test_pii_tracing_uses_one_shuffle(spark, lake, check, output):
    write_table(lake.files, output, "landed_files")
    write_table(lake.records, output, "landed_rows")
    check(
        lambda: pii_reach(spark, output).groupBy("table_name").count(),
        [("people", SCHEMAS), ("visits", SCHEMAS)],
        shuffled_per_record=2.5,
    )


def test_type_inference_and_overlap_share_one_shuffle(lake, check):
    check(
        lambda: overlap.compare_same_type(lake)
        .groupBy("data_type", F.col("m") > 0)
        .count(),
        [("VARCHAR", True, 4 * SCHEMAS), ("VARCHAR", False, 16 * SCHEMAS)],
        shuffled_per_record=2.5,
    )


def test_full_comparison_shuffles_only_values_of_large_schemas(lake, check):
    aggregates = [
        F.count_distinct("comparison_count"),
        F.max("comparison_count"),
        F.sum("m"),
    ]
    check(
        lambda: overlap.compare_columns(lake).select(aggregates),
        [(20 * SCHEMAS, 20 * SCHEMAS, 4 * PEOPLE)],
    )
