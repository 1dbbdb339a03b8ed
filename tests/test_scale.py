"""Scalability tests: query plan structure and non-broadcast code paths for large lakes."""

import re

import pytest
from pyspark.sql import functions as F

from lakegauge import Connection, Lake
from lakegauge.operators import (
    conformance,
    distributions,
    key_search,
    overlap,
    sampling,
    sketches,
)
from lakegauge.operators.composite_links import composite_foreign_keys
from lakegauge.operators.keys import composite_keys, functional_dependencies
from lakegauge.operators.near_copies import find_near_duplicate_columns
from lakegauge.operators.value_classes import PAIR_KEY, ValueClasses
from lakegauge.queries.registry import QUERIES
from lakegauge.sources.csv_files import StoredScan
from lakegauge.sources.manifest import read_manifest
from lakegauge.sources.tables import read_landed_lake
from tests.brute_force.structure import find_minimal_keys
from tests.helpers import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_queries_correct,
    assert_query_correct,
    assert_same_rows,
    largest_partition_fraction,
    count_shuffled_rows,
    settings,
    create_test_lake,
)


def generate_lake(spark, tables, rows, **columns):
    """Build a lake with `tables` files of `rows` records each.

    Each column is a SQL expression over `file_id` and `row_no`.
    """
    files = spark.range(tables).select(
        F.col("id").alias("file_id"),
        F.lit("s").alias("schema_name"),
        F.format_string("t%03d", "id").alias("table_name"),
        F.lit("f").alias("file_name"),
        F.lit(list(columns)).alias("header_names"),
    )
    fields = F.array(*(F.expr(sql).cast("string") for sql in columns.values()))
    records = spark.range(tables * rows).selectExpr(
        f"id div {rows} file_id", f"id % {rows} row_no"
    )
    return Lake.landed(files, records.withColumn("field_values", fields))


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", ["profile_tables", "column_counts", "top_values", "value_patterns"]
)
def test_values_are_scanned_once_without_python_udfs(
    spark, awkward_tables, capsys, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(QUERIES[name](spark, awkward_tables), capsys)
    assert len(re.findall("ReadSchema: struct<.*field_values", plan)) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["data_type", "manifest_conformance", "approx_frequent_values"]
)
def test_flags_and_sketches_do_not_shuffle_by_value(
    spark, awkward_tables, capsys, name
):
    plan = get_final_plan(QUERIES[name](spark, awkward_tables), capsys)
    assert not re.search(r"Exchange hashpartitioning\(.*\bvalue#", plan)


def test_queries_are_correct_without_broadcasts(spark, awkward_tables):
    query_names = [
        "scan_connection",
        "matching_rows",
        "find_joinable_columns",
        "orphan_values",
        "functional_dependencies",
        "numeric_summary",
        "profile_drift",
        "process_requests",
        "manifest_fallback",
        "composite_keys",
    ]
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        assert_queries_correct(spark, query_names, awkward_tables)


def test_single_large_file_is_spread_across_partitions(spark):
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "24"},
    ):
        lake = generate_lake(spark, 1, 60_000, id="row_no", state="'same'")
        assert largest_partition_fraction(lake.cells()) < 0.2
        assert largest_partition_fraction(lake.value_counts()) < 0.1


def test_shared_ids_are_paired_once_per_class_not_once_per_value(spark):
    classes = ValueClasses.of(generate_lake(spark, 40, 5000, id="row_no"))
    assert classes.members.count() == 40
    assert_same_rows(
        classes.shared().groupBy("m", "m2").count(), [(5000, 5000, 40 * 39 // 2)]
    )


def test_key_with_one_class_per_value_is_spread_across_partitions(spark, capsys):
    random_half_sql = (
        "if(file_id = 0 OR xxhash64(file_id, row_no) % 2 = 0, row_no, NULL)"
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "24"},
    ):
        classes = ValueClasses.of(generate_lake(spark, 25, 20_000, id=random_half_sql))
        key_classes = ValueClasses(classes.members.filter("table_name = 't000'"))
        assert key_classes.members.count() > 19_000
        rows_per_file = key_classes.members.groupBy(F.input_file_name()).count()
        assert rows_per_file.filter("count >= 6000").isEmpty()
        rarest = key_classes.rarest(0.4)
        assert (
            largest_partition_fraction(rarest) < 0.3
            and 0.6 < rarest.count() / key_classes.members.count() < 0.63
        )
        assert not re.search(r"Window.*class_", get_final_plan(rarest, capsys))

        pairs = key_classes.mostly_shared(
            0.4, "first_table != second_table", second=classes
        )
        assert (
            largest_partition_fraction(
                key_classes.of_first_columns(pairs.select(*PAIR_KEY))
            )
            < 0.8
        )
        assert_same_rows(
            pairs, key_classes.shared("first_table != second_table", classes).collect()
        )


def test_columns_that_share_only_flags_are_not_all_paired(spark):
    value_sql = "if(row_no < 2, string(row_no), file_id || '-' || least(row_no, 2 + file_id % 9))"
    lake = generate_lake(spark, 300, 12, flag=value_sql)
    assert (
        overlap.find_top_k_candidates(ValueClasses.of(lake), size=3).count() <= 6 * 300
    )


def test_best_matches_are_independent_of_widespread_threshold(spark, awkward_tables):
    matches = overlap.find_best_matches(
        read_landed_lake(spark, awkward_tables), widespread=2
    )
    assert_query_correct("best_column_matches", matches, awkward_tables)


def test_checks_on_short_wide_table_are_spread_across_partitions(spark):
    lake = generate_lake(spark, 1, 200, id="row_no")
    checks = spark.range(100).selectExpr(
        "'s' schema_name", "'t000' table_name", "id chunk"
    )
    for broadcast_conf in ({}, NO_BROADCAST_CONF):
        with settings(
            spark,
            broadcast_conf | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "24"},
        ):
            check_records = lake.records_by_check(checks, weight=F.lit(64))
            assert (
                check_records.count() == 200 * 100
                and largest_partition_fraction(check_records) < 0.25
            )


def test_quantiles_are_exact_regardless_of_accuracy_setting(spark):
    lake = generate_lake(
        spark,
        1,
        90_000,
        even="(row_no * 7919) % 90000",
        heavy="greatest(row_no, 30000)",
    )
    for accuracy in (10, 2000):
        summary = distributions.numeric_summary(lake, accuracy=accuracy)
        assert_same_rows(
            summary.select("column_name", "p25", "p50", "p75"),
            [("even", 22499.0, 44999.0, 67499.0), ("heavy", 30000.0, 44999.0, 67499.0)],
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    rows = 200_000
    value_sql = "row_no + file_id * 100000"
    lake = generate_lake(
        spark,
        2,
        rows,
        id=value_sql,
        mixed=f"if(row_no % 20 = 0, 'x', 'v' || ({value_sql}))",
    )
    hll_sketches = sketches.build_hll_sketches(lake)
    theta_sketches = sketches.build_theta_sketches(lake)
    assert all(
        len(row.sketch) < 40_000
        for row in hll_sketches.collect() + theta_sketches.collect()
    )
    for row in (
        sketches.estimate_distinct(hll_sketches).filter("column_name = 'id'").collect()
    ):
        assert row.distinct_estimate == pytest.approx(rows, rel=0.03)
    for row in sketches.estimate_overlap(theta_sketches).collect():
        assert row.jaccard_estimate == pytest.approx(
            (row.column1 == row.column2) / 3, abs=0.04
        )
    frequent_values = sketches.estimate_frequent_values(lake).collect()
    assert [row.cell_value for row in frequent_values] == ["x", "x"]
    assert all(
        0 <= row.count_estimate - rows / 20 <= rows / 200 for row in frequent_values
    )


def test_each_duplicate_column_gets_exactly_one_match(spark):
    matches = find_near_duplicate_columns(
        generate_lake(spark, 600, 30, id="row_no")
    ).collect()
    assert len({row.table_name for row in matches}) == len(matches) == 600
    assert all(
        row.jaccard_estimate == 1 and row.match_table != row.table_name
        for row in matches
    )


def test_samples_are_uniform_and_depend_only_on_seed(spark):
    lake = create_test_lake(
        spark, {"s/t/a": [["v"], *[["a"]] * 900], "s/t/b": [["v"], *[["b"]] * 2700]}
    )

    def sample_ids(source, seed):
        records = sampling.sample_records(source, 800, seed)
        return set(records.select("file_id", "row_no").collect())

    sample = sample_ids(lake, 1)
    assert len(sample) == 800 and 160 < sum(file_id == 1 for file_id, _ in sample) < 240
    assert (
        sample_ids(lake.with_records(lake.records.repartition(7)), 1)
        == sample
        != sample_ids(lake, 2)
    )


@pytest.mark.parametrize("unscreened", [0, key_search.MAX_CHECKS_WITHOUT_PREFILTER])
def test_single_duplicate_rejects_candidate_key(spark, unscreened):
    digits = {
        f"d{position}": F.expr(f"(id div {5**position}) % 5") for position in range(5)
    }
    almost_unique = {"almost": F.greatest("id", F.lit(1))}
    df = spark.range(5**5).withColumns(digits | almost_unique).drop("id")
    expected = find_minimal_keys(df.toArrow().to_pydict())
    assert_same_rows(key_search.minimal_keys(df, unscreened), expected)


def test_composite_key_search_prunes_records_with_unique_values(spark):
    rows = 20_000
    flags = {f"flag{i}": f"(row_no + {i}) % 2" for i in range(20)}
    lake = generate_lake(spark, 1, rows, almost="greatest(row_no, 1)", **flags)

    def run_key_search():
        actual = composite_keys(lake).select("column1", "column2")
        assert_same_rows(actual, [("almost", flag) for flag in flags])

    assert count_shuffled_rows(spark, run_key_search) < 2 * rows


@pytest.mark.parametrize("shared", ["'5000'", "NULL"])
def test_violations_missed_by_probes_are_still_detected(spark, monkeypatch, shared):
    monkeypatch.setattr("lakegauge.operators.keys.ROWS_PER_PROBE", 0)
    almost_unique_sql = f"if(row_no IN (5000, 5002), {shared}, string(row_no))"
    lake = generate_lake(
        spark, 1, 6000, almost=almost_unique_sql, same="row_no % 2", other="row_no % 3"
    )
    assert_same_rows(
        composite_keys(lake).select("column1", "column2"), [("almost", "other")]
    )
    dependencies = functional_dependencies(lake).select("determinant", "dependent")
    assert_same_rows(dependencies, [("almost", "same")])


def test_sampling_only_prunes_composite_foreign_key_candidates(spark):
    grid = [[row, seat] for row in range(30) for seat in range(20)]
    sold = [[*seat_key, seat_key[1]] for seat_key in grid] * 3 + [[29, 19, 19]]
    files = {
        "s/seats/f": [["row", "seat"], *grid],
        "s/sold/f": [["r", "s", "again"], *sold],
    }
    files["s/all but one/f"] = [["row", "seat"], *grid[1:]]
    foreign_keys = composite_foreign_keys(
        create_test_lake(spark, files), unscreened_pairs=0
    )
    assert_same_rows(
        foreign_keys.select(
            "child_table",
            "child_column1",
            "child_column2",
            "parent_table",
            "child_rows",
        ),
        [
            ("sold", "r", "s", "seats", 1801),
            ("sold", "r", "again", "seats", 1801),
            ("sold", "s", "again", "seats", 1801),
            ("sold", "again", "s", "seats", 1801),
            ("all but one", "row", "seat", "seats", 599),
        ],
    )


def test_lake_conforms_to_its_draft_manifest(spark, awkward_tables, output):
    draft = QUERIES["manifest_draft"](spark, awkward_tables, output)
    manifest = read_manifest(spark, Connection.local(f"{output}/manifest").tree())
    results = conformance.check_declarations(
        read_landed_lake(spark, awkward_tables), manifest
    )
    assert_same_rows(results.groupBy("conforms").count(), [(True, draft.count())])


def test_wide_stored_files_are_profiled_in_bounded_partitions(spark):
    content = F.repeat(F.lit("1," * 99 + "1\n"), 101).cast("binary").alias("file_bytes")
    files = spark.range(300).select(
        F.format_string("s/t/%d.csv", "id").alias("file_path"), content
    )
    (part,) = StoredScan(files).lake().parts()
    assert largest_partition_fraction(part.records) * 300 * 100 * 100 < 1_000_000
