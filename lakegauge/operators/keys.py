"""Discover keys and functional dependencies within a table.

Values are compared as exact strings, and null counts as a single value.

Checking all column pairs is quadratic in the table's width for every record. Candidates are
therefore pruned first with single-column statistics, and then with a small sample of records that
share one of a column's most frequent values, where violations are most likely. The remaining
candidates are validated against all records, so the result is exact. A violation requires two
records with the same value in the first column, so records whose value is known to be unique are
not paired with other columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import (
    CHECKS_PER_ROW,
    COLUMN_KEY,
    COLUMN_HASH_KEY,
    TABLE_KEY,
    Lake,
    explode_columns,
    table_field,
    with_column_id,
)
from lakegauge.operators.duplicates import duplicate_records
from lakegauge.toolkit.joins import join_lookup, prefilter_by_bloom, tiled_join
from lakegauge.toolkit.measured import materialize_with_metrics
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import mark_as_subset

PROBES_PER_COLUMN = 16
ROWS_PER_PROBE = 8

_COLUMN_STATS_FIELDS = ["column", "place", "distinct", "commonest"]
_VALUE1_HASH = ["value1_high", "value1_low"]
_VALUE2_HASH = ["value2_high", "value2_low"]


def check_keys_across_files(lake: Lake) -> DataFrame:
    """Count cross-file duplicates for columns that span multiple files and are unique in each."""
    multi_file_columns = (
        explode_columns(lake.sized_files().filter(F.col("record_count") > 0))
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("file_count"))
        .filter(F.col("file_count") > 1)
    )
    is_collision = F.col("files") > 1
    return lake.named(
        lake.cells_of(with_column_id(multi_file_columns))
        .groupBy(*COLUMN_HASH_KEY, "file_count", "value")
        .agg(F.count("*").alias("rows"), F.count_distinct("file_id").alias("files"))
        .groupBy(*COLUMN_HASH_KEY, "file_count")
        .agg(
            F.sum("rows").alias("record_count"),
            F.count_if(is_collision).alias("colliding_values"),
            F.sum(F.when(is_collision, F.col("rows")).otherwise(0)).alias(
                "colliding_rows"
            ),
            F.bool_and(~is_collision).alias("still_key"),
            F.bool_and(F.col("rows") == F.col("files")).alias("key_of_each_file"),
        )
        .filter("key_of_each_file")
        .drop("key_of_each_file")
    )


def composite_keys(lake: Lake, value_counts: DataFrame | None = None) -> DataFrame:
    """Find column pairs that uniquely identify a table's records when neither column does alone.

    `places` holds the positions of the two columns in the table. Pass the lake's materialized
    `value_counts`, if available, to avoid a scan.
    """
    lake = lake.gathered().with_stored_columns()
    hashed_counts = _hashed_value_counts(lake, value_counts)
    column_stats, column_pairs = _pair_columns(
        _compute_column_stats(lake, hashed_counts).filter("commonest > 1")
    )
    # Records that share a value in one column must all differ in the other. The column with higher
    # cardinality comes first, because its groups are small enough to be sampled in full.
    candidates = column_pairs.filter(
        """commonest1 <= distinct2 AND commonest2 <= distinct1
        AND (distinct1 > distinct2 OR distinct1 = distinct2 AND place1 < place2)"""
    )

    def find_duplicate_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.groupBy("candidate", *_VALUE1_HASH, *_VALUE2_HASH)
            .count()
            .filter("count > 1")
        )

    sides = [
        F.struct(*(F.col(name + side).alias(name) for name in _COLUMN_STATS_FIELDS))
        for side in "12"
    ]
    first = F.least(*sides)
    second = F.greatest(*sides)
    return _validate_candidates(
        lake, hashed_counts, column_stats, candidates, find_duplicate_pairs
    ).select(
        *TABLE_KEY,
        first["column"].alias("column1"),
        second["column"].alias("column2"),
        "record_count",
        first["distinct"].alias("distinct1"),
        second["distinct"].alias("distinct2"),
        F.array(first["place"], second["place"]).alias("places"),
    )


def functional_dependencies(lake: Lake) -> DataFrame:
    """Find column pairs where `determinant` functionally determines `dependent`.

    Excludes constant columns and keys of the deduplicated records, which determine every column.
    """
    lake = lake.gathered().with_stored_columns()
    hashed_counts = _hashed_value_counts(lake)
    distinct_records = lake.per_schema_part(duplicate_records).select(
        *TABLE_KEY, "distinct_records"
    )
    column_stats = _compute_column_stats(lake, hashed_counts).join(
        distinct_records, TABLE_KEY
    )
    column_stats, column_pairs = _pair_columns(
        column_stats.filter("distinct BETWEEN 2 AND distinct_records - 1")
    )
    # Each group of the dependent is a union of determinant groups, so the dependent cannot have
    # more distinct values or a lower maximum frequency.
    candidates = column_pairs.filter(
        "place1 != place2 AND distinct1 >= distinct2 AND commonest1 <= commonest2"
    )

    def find_dependency_violations(pairs: DataFrame) -> DataFrame:
        has_multiple_values = F.array(*map(F.min, _VALUE2_HASH)) != F.array(
            *map(F.max, _VALUE2_HASH)
        )
        return (
            pairs.groupBy("candidate", *_VALUE1_HASH)
            .agg(has_multiple_values.alias("varies"))
            .filter("varies")
        )

    return (
        _validate_candidates(
            lake, hashed_counts, column_stats, candidates, find_dependency_violations
        )
        .select(*TABLE_KEY, "column1", "column2", "distinct1", "distinct2")
        .toDF(
            *TABLE_KEY,
            "determinant",
            "dependent",
            "determinant_values",
            "dependent_values",
        )
    )


def _hashed_value_counts(
    lake: Lake, value_counts: DataFrame | None = None
) -> DataFrame:
    """Return the `value_hash` and `row_count` of each distinct value in each column.

    The hash is null for values that occur only once: it is never needed, and hashes do not compress.
    """
    value_hash = F.when(F.col("row_count") > 1, F.xxhash64("value"))
    output_columns = [*COLUMN_HASH_KEY, value_hash.alias("value_hash"), "row_count"]
    if value_counts is not None:
        return value_counts.select(output_columns)
    return materialize(
        lake.per_schema_part(Lake.value_counts).select(output_columns), "value-counts"
    )


def _compute_column_stats(lake: Lake, hashed_counts: DataFrame) -> DataFrame:
    """Compute the `distinct` count and maximum frequency (`commonest`) of each non-empty column.

    `probes` holds the `value_hash` and `rows` of some of its most frequent values, including null.
    """
    totals = (
        hashed_counts.groupBy(
            *COLUMN_HASH_KEY, F.pmod("value_hash", F.lit(PROBES_PER_COLUMN))
        )
        .agg(
            F.sum("row_count").alias("present_rows"),
            F.count("*").alias("values"),
            F.max_by("value_hash", "row_count").alias("value_hash"),
            F.max("row_count").alias("rows"),
        )
        .groupBy(*COLUMN_HASH_KEY)
        .agg(
            F.sum("present_rows").alias("present_rows"),
            F.sum("values").alias("values"),
            F.collect_list(F.struct("value_hash", "rows")).alias("probes"),
        )
    )
    null_count = F.col("record_count") - F.col("present_rows")
    null_hash = F.xxhash64(F.lit(None).cast("string"))
    probes = F.array_append(
        "probes", F.struct(null_hash.alias("value_hash"), null_count.alias("rows"))
    )
    return join_lookup(
        totals, lake.sized_columns(), COLUMN_HASH_KEY, COLUMN_HASH_KEY
    ).select(
        *TABLE_KEY,
        "record_count",
        "column_hash",
        F.col("column_name").alias("column"),
        F.col("column_no").alias("place"),
        (F.col("values") + (null_count > 0).cast("long")).alias("distinct"),
        (2 * F.col("values") > F.col("present_rows")).alias("seldom_repeats"),
        F.array_max(probes["rows"]).alias("commonest"),
        F.filter(probes, lambda probe: probe["rows"] > 1).alias("probes"),
    )


def _pair_columns(column_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized column statistics and their self-join within each table."""
    # Upper bound on the pair count: the first k odd numbers sum to k^2, and a table's k column
    # positions are at least 0, 1, ..., k - 1.
    column_stats, metrics = materialize_with_metrics(
        column_stats, "columns", pairs=F.sum(2 * F.col("place") + 1)
    )
    join_keys = [*TABLE_KEY, "record_count"]
    first, second = (
        column_stats.select(
            *join_keys,
            *(F.col(name).alias(name + side) for name in _COLUMN_STATS_FIELDS),
        )
        for side in "12"
    )
    return column_stats, tiled_join(
        first, second, join_keys, ["place1"], ["place2"], metrics.pairs
    )


def _validate_candidates(
    lake: Lake,
    hashed_counts: DataFrame,
    column_stats: DataFrame,
    candidates: DataFrame,
    find_violations: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the candidates with no violations, checking a sample first and then all records."""
    remaining = candidates.withColumn("candidate", F.monotonically_increasing_id())
    for filter_records in (
        _sample_probe_records,
        lambda records: _prefilter_repeated_values(
            records, hashed_counts, column_stats
        ),
    ):
        remaining = materialize(remaining, "candidates")
        pairs = _hash_value_pairs(
            filter_records(_with_first_column_values(lake, remaining, column_stats))
        )
        invalid_candidates = find_violations(pairs).select("candidate").distinct()
        remaining = remaining.join(invalid_candidates, "candidate", "left_anti")
    return remaining


def _with_first_column_values(
    lake: Lake, candidates: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Return one row per record, first column (`value1`) and chunk of second columns (`partners`)."""
    first_column_key = [*TABLE_KEY, "place1"]
    chunks = candidates.groupBy(
        *first_column_key, F.floor(F.col("place2") / CHECKS_PER_ROW).alias("chunk")
    )
    chunks = chunks.agg(
        F.collect_list(F.struct("candidate", "place2")).alias("partners")
    )
    first_stats = column_stats.withColumnRenamed("place", "place1")
    first_stats = first_stats.select(
        *first_column_key, "column_hash", "seldom_repeats", "probes"
    )
    checks = join_lookup(
        chunks, mark_as_subset(column_stats, first_stats), first_column_key, ["chunk"]
    )
    records = lake.records_by_check(checks, F.size("partners"))
    return records.withColumn("value1", table_field(F.col("place1")))


def _sample_probe_records(records: DataFrame) -> DataFrame:
    """Sample about `ROWS_PER_PROBE` records for each of the first column's `probes`."""
    probe_index = (
        F.array_position("probes.value_hash", F.xxhash64("value1")).cast("int") - 1
    )
    probe_row_count = F.get("probes", probe_index)["rows"]
    return records.filter(
        F.pmod(F.xxhash64("file_id", "row_no"), probe_row_count) < ROWS_PER_PROBE
    )


def _prefilter_repeated_values(
    records: DataFrame, hashed_counts: DataFrame, column_stats: DataFrame
) -> DataFrame:
    """Keep all records with a duplicated `value1`, allowing false positives.

    Only columns that rarely repeat a value are filtered, as the others would saturate the Bloom
    filter for little gain. Records of those other columns, and records with a null value, use the
    column hash as their filter key, so they always pass.
    """
    high_cardinality_columns = mark_as_subset(
        column_stats, column_stats.filter("seldom_repeats").select("column_hash")
    )
    repeated_values = join_lookup(
        hashed_counts.filter("row_count > 1"),
        high_cardinality_columns,
        ["column_hash"],
        ["value_hash"],
    )
    repeated_keys = repeated_values.select(
        F.xxhash64("column_hash", "value_hash").alias("pass")
    )
    filter_key = F.when(
        F.col("seldom_repeats") & F.col("value1").isNotNull(),
        F.xxhash64("column_hash", F.xxhash64("value1")),
    ).otherwise(F.col("column_hash"))
    return prefilter_by_bloom(
        records.withColumn("pass", filter_key),
        repeated_keys.union(column_stats.select("column_hash")),
        ["pass"],
    )


def _hash_value_pairs(records: DataFrame) -> DataFrame:
    """Compute 128-bit hashes of both values for each record and each `candidate` in `partners`."""

    def hash_value(column_name: str, aliases: list[str]) -> list[Column]:
        return [
            F.xxhash64(F.lit(seed), column_name).alias(name)
            for seed, name in enumerate(aliases)
        ]

    return (
        records.select("*", F.inline("partners"))
        .withColumn("value2", table_field(F.col("place2")))
        .select(
            "candidate",
            *hash_value("value1", _VALUE1_HASH),
            *hash_value("value2", _VALUE2_HASH),
        )
    )
