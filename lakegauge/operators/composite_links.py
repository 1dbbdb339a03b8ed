"""Inference of two-column composite foreign keys.

A column pair is treated as one column of value pairs, identified by the array of the columns'
positions in the table. This reduces containment to the single-column case. Only pairs that cannot
be pruned by single-column overlap are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import CHECKS_PER_ROW, COLUMN_KEY, TABLE_KEY, Lake, table_field
from lakegauge.operators.foreign_keys import CHILD, LINK, PARENT, directed_overlaps
from lakegauge.operators.keys import composite_keys
from lakegauge.operators.sampling import sample_records
from lakegauge.operators.value_classes import (
    FIRST_SIDE_KEY,
    PAIR_KEY,
    ValueClasses,
    as_first_side,
)
from lakegauge.toolkit.joins import join_lookup, tiled_join
from lakegauge.toolkit.measured import materialize_with_metrics
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import mark_as_subset

PREFILTER_SAMPLE_SIZE = 200
# Sampling a table with fewer records costs more than it saves.
PREFILTER_MIN_TABLE_RECORDS = 5 * PREFILTER_SAMPLE_SIZE
MAX_PAIRS_WITHOUT_PREFILTER = 10_000_000


def composite_foreign_keys(
    lake: Lake, unscreened_pairs: int = MAX_PAIRS_WITHOUT_PREFILTER
) -> DataFrame:
    """Find column pairs with at least two distinct value pairs, all contained in a two-column key.

    Records with a null in either child column are ignored. If checking all candidates would
    generate more than `unscreened_pairs` value pairs, they are first prefiltered on a sample.
    """
    lake = lake.gathered().with_stored_columns()
    total_records = F.sum("record_count")
    candidates, metrics = materialize_with_metrics(
        _find_candidates(lake), "candidates", pairs=total_records
    )
    # A child's pairs are generated once for all parents, so `metrics.pairs` is only an upper bound.
    required_pairs = (
        candidates.select(*CHILD, "record_count").distinct().select(total_records)
    )
    if (
        metrics.pairs > unscreened_pairs
        and required_pairs.first()[0] > unscreened_pairs
    ):
        rejected = _rejected_by_sample(lake, candidates)
        candidates = materialize(
            candidates.join(rejected, LINK, "left_anti"), "candidates"
        )

    links = _measure_candidates(candidates, lake).filter("shared_values = child_pairs")
    return links.filter("child_pairs > 1").select(
        "schema_name",
        "child_table",
        "child_column1",
        "child_column2",
        "parent_table",
        "parent_column1",
        "parent_column2",
        "child_rows",
        "child_pairs",
    )


def _find_candidates(lake: Lake) -> DataFrame:
    """Return each candidate `LINK` between column pairs, with the names of its four columns."""
    key_cols = [*PARENT, "parent_column1", "parent_column2"]
    keys = composite_keys(lake).select(*TABLE_KEY, "places", "column1", "column2")
    keys = materialize(keys.toDF(*key_cols), "keys")
    component_matches = materialize(_match_key_components(lake, keys), "halves")

    join_keys = [*key_cols, "child_table", "record_count"]
    component_cols = ["child_column", "place", "unmatched", "nulls"]
    first, second = (
        component_matches.filter(F.col("half") == i).select(
            *join_keys,
            *(F.col(name).alias(f"{name}{i + 1}") for name in component_cols),
        )
        for i in (0, 1)
    )
    # An unmatched value is allowed only in a record whose other child column is null.
    return (
        tiled_join(first, second, join_keys, ["place1"], ["place2"])
        .filter("place1 != place2 AND unmatched1 <= nulls2 AND unmatched2 <= nulls1")
        .withColumn("child_column", F.array("place1", "place2"))
        .select(*join_keys, "child_column", "child_column1", "child_column2")
    )


def _match_key_components(lake: Lake, keys: DataFrame) -> DataFrame:
    """Match each key component (`half`) to the columns of other tables that share a value."""
    join_keys = ["schema_name", "parent_table", "key_column"]
    component_names = F.array("parent_column1", "parent_column2")
    components = keys.select(
        "*", F.posexplode(component_names).alias("half", "key_column")
    )
    classes = ValueClasses.of(lake)
    key_classes = classes.restricted_to(components.select(*join_keys).toDF(*COLUMN_KEY))
    columns = lake.sized_columns()
    children = columns.select(*COLUMN_KEY, "column_no", "record_count")
    children = mark_as_subset(columns, children.toDF(*CHILD, "place", "record_count"))
    overlaps = (
        join_lookup(directed_overlaps(classes, key_classes), children, CHILD, PARENT)
        .withColumnRenamed("parent_column", "key_column")
        .withColumn("unmatched", F.col("child_rows") - F.col("matched_child_rows"))
        .withColumn("nulls", F.col("record_count") - F.col("child_rows"))
    )
    return tiled_join(
        materialize(overlaps, "overlaps"), components, join_keys, CHILD, PARENT
    )


def _rejected_by_sample(lake: Lake, candidates: DataFrame) -> DataFrame:
    """Return the candidates that fail on a sample of each large child table (not exhaustive)."""
    large_candidates = candidates.filter(
        F.col("record_count") > PREFILTER_MIN_TABLE_RECORDS
    )
    tables = large_candidates.select("schema_name", "child_table").toDF(*TABLE_KEY)
    children = lake.restricted_to(lake.files.join(tables, TABLE_KEY, "left_semi"))
    sample = children.with_records(
        materialize(sample_records(children, PREFILTER_SAMPLE_SIZE), "sample")
    )
    return _measure_candidates(large_candidates, lake, sample).filter(
        "shared_values < child_pairs"
    )


def _measure_candidates(
    candidates: DataFrame, lake: Lake, sample: Lake | None = None
) -> DataFrame:
    """Compute `child_rows`, `child_pairs` and `shared_values` (matched pairs) for each candidate.

    If `sample` is given, the child side uses only the sampled records.
    """
    children = candidates.select(*CHILD, F.lit("child"))
    parents = candidates.select(*PARENT, F.lit("parent"))
    if sample is None:
        both_sides = children.union(parents)
        classes = ValueClasses.of_parts(
            lake, lambda part: _count_value_pairs(part, both_sides)
        )
    else:
        counts = _count_value_pairs(sample, children).union(
            _count_value_pairs(lake, parents)
        )
        classes = ValueClasses.of_named(counts)
    pairs = candidates.select(
        "*",
        F.col("child_table").alias("first_table"),
        F.col("parent_table").alias("second_table"),
        _tag_with_role("child_column", "child").alias("column1"),
        _tag_with_role("parent_column", "parent").alias("column2"),
    )
    totals = as_first_side(
        classes.totals(), present_rows="child_rows", distinct_values="child_pairs"
    )
    return (
        pairs.join(totals, FIRST_SIDE_KEY)
        .join(classes.shared_by(pairs), PAIR_KEY, "left")
        .select(*candidates.columns, "child_rows", "child_pairs", "shared_values")
        .fillna(0, ["shared_values"])
    )


def _count_value_pairs(lake: Lake, column_pairs: DataFrame) -> DataFrame:
    requested = lake.in_own_schemas(
        column_pairs.toDF(*TABLE_KEY, "places", "role")
    ).distinct()
    chunk = F.array(
        F.col("places")[0], F.floor(F.col("places")[1] / CHECKS_PER_ROW)
    ).alias("chunk")
    chunks = requested.groupBy(*TABLE_KEY, "role", chunk).agg(
        F.collect_list("places").alias("wanted")
    )
    first, second = (table_field(F.col("places")[i]) for i in (0, 1))
    group_keys = [*lake.placement.columns, *TABLE_KEY, "role", "places"]
    return (
        lake.records_by_check(chunks, F.size("wanted"))
        .withColumn("places", F.explode("wanted"))
        .filter(first.isNotNull() & second.isNotNull())
        .groupBy(*group_keys, F.array(first, second).alias("value"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("column_name", F.struct("role", "places"))
    )


def _tag_with_role(positions_col: str, role: str) -> Column:
    """Tag a column pair with its role, since it can be both a sampled child and a full parent."""
    return F.struct(F.lit(role).alias("role"), F.col(positions_col).alias("places"))
