"""Find a near-duplicate of each identifier-like column anywhere in the lake.

MinHash LSH assigns columns with similar value sets to the same buckets. Thousands of copies of a
column could share a bucket, but each needs only one match. Every column is therefore first compared
with two anchor columns from each of its buckets. Only columns that remain unmatched are compared
with the rest of the bucket, where columns with identical value sets are reduced to at most two
representatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, TABLE_KEY, Lake
from lakegauge.operators.sketches import sketch_similarity
from lakegauge.toolkit.joins import join_lookup, prefilter_by_bloom, tiled_join
from lakegauge.toolkit.scratch import materialize

# With 16 bands of 4 hashes, the false negative rate at Jaccard similarity 0.8 is about 1 in 4,600.
NUM_BANDS = 16
HASHES_PER_BAND = 4
SKETCH_LOG_ENTRIES = 10


def find_near_duplicate_columns(
    lake: Lake, min_distinct_values: int = 20, min_similarity: float = 0.7
) -> DataFrame:
    """Return at most one match from another table for each identifier-like column.

    A column is identifier-like if its distinct count is at least `min_distinct_values` and at least
    half its non-null row count.
    """
    raw_signatures = lake.gathered().per_schema_part(
        lambda part: _compute_signatures(part, min_distinct_values)
    )
    signatures = materialize(raw_signatures, "signatures")
    bucket_members = signatures.select(
        "column", "distinct_values", F.explode("buckets").alias("bucket")
    )

    # If a group spans multiple tables, its min and max columns always come from different tables.
    min_max_columns = F.array_distinct(F.array(F.min("column"), F.max("column"))).alias(
        "ends"
    )
    anchors = bucket_members.groupBy("bucket").agg(min_max_columns)
    members_with_anchors = join_lookup(bucket_members, anchors, ["bucket"], ["column"])
    anchor_pairs = members_with_anchors.select(
        "column", F.explode("ends").alias("match")
    )
    anchor_matches = materialize(
        _select_best_matches(anchor_pairs, signatures, min_similarity), "matches"
    )

    unmatched = materialize(
        bucket_members.join(anchor_matches, "column", "left_anti"), "unmatched"
    )
    representatives = (
        signatures.groupBy("value_set")
        .agg(min_max_columns)
        .select(F.explode("ends").alias("column"))
    )
    candidates = materialize(
        bucket_members.join(representatives, "column", "left_semi"), "partners"
    )
    candidates = candidates.toDF("match", "match_values", "bucket")
    distinct_counts = (F.col("distinct_values"), F.col("match_values"))
    fallback_pairs = tiled_join(
        unmatched, candidates, ["bucket"], ["column"], ["match"]
    ).filter(F.least(*distinct_counts) >= min_similarity * F.greatest(*distinct_counts))
    return anchor_matches.union(
        _select_best_matches(fallback_pairs, signatures, min_similarity)
    ).select(
        "column.*",
        "distinct_values",
        F.col("match.schema_name").alias("match_schema"),
        F.col("match.table_name").alias("match_table"),
        F.col("match.column_name").alias("match_column"),
        "jaccard_estimate",
    )


def _compute_signatures(lake: Lake, min_distinct_values: int) -> DataFrame:
    """Compute each eligible column's LSH `buckets` and a theta `sketch` for verifying matches."""

    def hash_band(band: int) -> Column:
        seeds = range(band * HASHES_PER_BAND, (band + 1) * HASHES_PER_BAND)
        return F.xxhash64(
            *(F.expr(f"min(xxhash64({seed}, value_hash))") for seed in seeds)
        )

    distinct_count = F.col("distinct_values")
    return (
        lake.value_counts()
        .withColumn("value_hash", F.xxhash64("value"))
        .groupBy(*COLUMN_HASH_KEY)
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("row_count").alias("present_rows"),
            F.bit_xor("value_hash").alias("value_set"),
            F.array(*map(hash_band, range(NUM_BANDS))).alias("buckets"),
            F.theta_sketch_agg("value_hash", SKETCH_LOG_ENTRIES).alias("sketch"),
        )
        .filter(
            (distinct_count >= min_distinct_values)
            & (2 * distinct_count >= F.col("present_rows"))
        )
        .transform(lake.named)
        .select(
            F.struct(*COLUMN_KEY).alias("column"),
            distinct_count,
            "value_set",
            "buckets",
            "sketch",
        )
    )


def _select_best_matches(
    candidates: DataFrame, signatures: DataFrame, min_similarity: float
) -> DataFrame:
    """Score (`column`, `match`) pairs and keep each column's best match if it meets the threshold."""
    source_table, match_table = (
        F.array(*(F.col(side)[name] for name in TABLE_KEY))
        for side in ("column", "match")
    )
    pairs = (
        candidates.filter(source_table != match_table)
        .select("column", "match")
        .distinct()
    )
    pairs = materialize(pairs, "pairs")
    match_sketches = signatures.select("column", "sketch").toDF("match", "match_sketch")
    scored_match = F.struct(
        sketch_similarity("sketch", "match_sketch").alias("jaccard_estimate"), "match"
    )
    # Sketches are large, so filter out unpaired columns before the shuffle.
    return (
        pairs.join(prefilter_by_bloom(signatures, pairs, ["column"]), "column")
        .join(prefilter_by_bloom(match_sketches, pairs, ["match"]), "match")
        .groupBy("column", "distinct_values")
        .agg(F.max(scored_match).alias("best"))
        .select("column", "distinct_values", "best.*")
        .filter(F.col("jaccard_estimate") >= min_similarity)
    )
