"""Approximate queries with known error bounds, for very large lakes."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators import sampling, sketches
from lakegauge.operators.near_copies import find_near_duplicate_columns
from lakegauge.sources.tables import read_landed_lake
from lakegauge.toolkit.scratch import resolve_output_folder, store


def approx_distinct_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts per table column from per-file sketches in `<output>/sketches`."""
    path = f"{resolve_output_folder(spark, output)}/sketches"
    hll_sketches = store(
        sketches.build_hll_sketches(read_landed_lake(spark, folder)), path
    )
    return sketches.estimate_distinct(hll_sketches)


def approx_overlap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each column pair's similarity from per-column sketches in `<output>/sketches`."""
    path = f"{resolve_output_folder(spark, output)}/sketches"
    theta_sketches = store(
        sketches.build_theta_sketches(read_landed_lake(spark, folder)), path
    )
    return sketches.estimate_overlap(theta_sketches)


def approx_similar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find a near-duplicate in any schema for each identifier-like column."""
    return find_near_duplicate_columns(read_landed_lake(spark, folder))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate seven quantiles of every numeric column, including the tails."""
    return sketches.estimate_quantiles(read_landed_lake(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that make up at least 5% of a column, such as defaults and skewed keys."""
    return sketches.estimate_frequent_values(read_landed_lake(spark, folder))


def sampled_profile(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Profile a uniform sample of every table and write the sample to `<output>/sample`."""
    lake = read_landed_lake(spark, folder)
    path = f"{resolve_output_folder(spark, output)}/sample"
    return sampling.profile_sample(
        lake, store(sampling.sample_records(lake, size, seed), path)
    )
