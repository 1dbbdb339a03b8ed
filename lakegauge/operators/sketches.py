"""Approximate statistics from mergeable, bounded-size sketches.

Intended for lakes too large for exact computation. All records are scanned, but only sketches are
shuffled, never raw values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.numbers import share
from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, FILE_COLUMN_KEY, Lake
from lakegauge.operators.distributions import numeric_columns
from lakegauge.operators.value_classes import (
    FIRST_SIDE_KEY,
    PAIR_KEY,
    SECOND_SIDE_KEY,
    as_first_side,
    as_second_side,
)
from lakegauge.toolkit.joins import tiled_join

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def build_hll_sketches(lake: Lake, log_buckets: int = 14) -> DataFrame:
    """Build one HyperLogLog `sketch` per file and column, or null if the column has no values.

    At the default precision, a sketch uses at most 16 KB and has a standard error of 0.8%. Sketches
    for new files can be appended incrementally to those already stored.
    """
    sketches = (
        lake.file_values()
        .groupBy(*FILE_COLUMN_KEY)
        .agg(
            F.count("*").alias("present_rows"),
            F.hll_sketch_agg("value", log_buckets).alias("sketch"),
        )
    )
    columns = lake.file_columns().select(*FILE_COLUMN_KEY, *COLUMN_KEY)
    return columns.join(sketches, FILE_COLUMN_KEY, "left").fillna(0, ["present_rows"])


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Merge `build_hll_sketches` output into an approximate distinct count per table column."""
    row_count = F.sum("present_rows")
    estimate = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    # Group columns without values separately, since merging an empty sketch would lower precision.
    return (
        sketches.groupBy(*COLUMN_KEY, F.col("sketch").isNull())
        .agg(
            row_count.alias("present_rows"),
            F.least(estimate, row_count).alias("estimate"),
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            row_count.alias("present_rows"),
            F.max("estimate").alias("distinct_estimate"),
        )
    )


def build_theta_sketches(lake: Lake, log_entries: int = 11) -> DataFrame:
    """Build one theta `sketch` per table column, or null if the column has no values.

    The default retains about 2,048 hashes, giving similarity estimates a standard error near 0.01.
    """
    sketches = (
        lake.values()
        .groupBy(*COLUMN_HASH_KEY)
        .agg(
            F.count("*").alias("present_rows"),
            F.theta_sketch_agg("value", log_entries).alias("sketch"),
        )
    )
    return lake.named(sketches, "left").fillna(0, ["present_rows"])


def estimate_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of cross-table column pairs from `build_theta_sketches`."""
    first = as_first_side(sketches, present_rows="n1", sketch="sketch1")
    second = as_second_side(sketches, present_rows="n2", sketch="sketch2")
    return (
        tiled_join(first, second, ["schema_name"], FIRST_SIDE_KEY, SECOND_SIDE_KEY)
        .filter("first_table < second_table")
        .select(
            *PAIR_KEY,
            "n1",
            "n2",
            sketch_similarity("sketch1", "sketch2").alias("jaccard_estimate"),
        )
    )


def sketch_similarity(first_col: str, second_col: str) -> Column:
    """Estimate Jaccard similarity from two theta sketches, returning 0 if either is null."""
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(first_col, second_col)
    )
    union_size = F.theta_sketch_estimate(F.theta_union(first_col, second_col))
    return F.when(
        intersection_size > 0, F.least(share(intersection_size, union_size), F.lit(1.0))
    ).otherwise(0.0)


def estimate_quantiles(
    lake: Lake, percentiles: Sequence[int] = DEFAULT_PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles per numeric column with a relative rank error of at most 1/`accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("finite", fractions, accuracy).alias(
        "quantile_estimate"
    )
    return (
        numeric_columns(lake, estimates)
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            *COLUMN_KEY,
            "finite_rows",
            F.inline(F.arrays_zip("pct", "quantile_estimate")),
        )
        .select(*COLUMN_KEY, "pct", "finite_rows", "quantile_estimate")
    )


def estimate_frequent_values(
    lake: Lake, min_share: float = 0.05, max_error: float = 0.005
) -> DataFrame:
    """Return the values that account for at least `min_share` of a column's non-null rows.

    There are no false negatives. Counts are overestimated by at most `max_error` of the rows, so
    values within that margin below the threshold may appear as false positives.
    """
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = max(math.ceil(4 / max_error), top_k)
    top_values = F.call_function(
        "approx_top_k", F.col("value"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        lake.values()
        .groupBy(*COLUMN_HASH_KEY)
        .agg(F.count("*").alias("present_rows"), top_values.alias("top"))
        .transform(lake.named)
        .select(*COLUMN_KEY, "present_rows", F.inline("top"))
        .filter(F.col("count") / F.col("present_rows") >= min_share)
        .select(
            *COLUMN_KEY,
            F.col("item").alias("cell_value"),
            "present_rows",
            F.col("count").alias("count_estimate"),
        )
    )
