"""Near-duplicate detection with SimHash, using pigeonring filtering to avoid all-pairs comparison.

Arrange the bits in a ring of m segments. If two fingerprints differ in at most t bits, there is a
segment from which every chain of l consecutive segments differs in at most l * t / m bits (Qin and
Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). The chain with a
threshold of zero is the join key; the longer chains prune the resulting candidate pairs.
"""

import functools
import itertools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.corpus import materialize, text_or_empty, words
from lakegauge.toolkit.graphs import connected_components
from lakegauge.toolkit.joins import join_lookup

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 1024

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, hex `fingerprint`, `component_id`, `kept` and `text_hash`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    Texts without words have a zero fingerprint. Rows with the same id and text are deduplicated.
    `component_id` is null only if the component has no non-null id. Very long texts are not
    chunked, so a text's word list must fit in one task's memory.

    Identical fingerprints share one graph node, so exact duplicates never add edges.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    groups = doc_fingerprints.groupBy("bits").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    groups = materialize(groups, "fingerprint-classes")
    components = connected_components(close_pairs(groups.select("bits"), max_distance))
    linked = materialize(
        groups.join(components.withColumnRenamed("node", "bits"), "bits"), "linked"
    )
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("first_id"))
    near_duplicates = join_lookup(
        linked.drop("first_id"), min_ids, ["component"], salt_by=["bits"]
    )
    exact_duplicates = groups.filter(F.col("count") > 1).join(
        linked, "bits", "left_anti"
    )
    duplicates = materialize(
        exact_duplicates.unionByName(near_duplicates.drop("component")),
        "grouped-classes",
    )

    component_id = F.coalesce("first_id", "doc_id")
    return join_lookup(
        doc_fingerprints,
        duplicates,
        ["bits"],
        ["doc_id"],
        "left",
        key_counts=duplicates,
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), BITS // 4, "0").alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute SimHash `bits` per `doc_id` and `text_hash` by majority vote of XXH64 shingle hashes.

    Only letters A to Z are lowercased. A text shorter than `shingle_words` words is one shingle.
    """
    text = text_or_empty()
    lowercase_words = words(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    tokenized = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), lowercase_words.alias("words")
    )

    def hash_shingle(start: Column) -> Column:
        shingle = F.concat_ws(
            " ", *(F.get("words", start + k) for k in range(shingle_words))
        )
        return F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.explode(F.transform(starts, hash_shingle)).alias("hash")
    votes = F.array(
        *(F.sum(F.getbit("hash", F.lit(bit))) for bit in reversed(range(BITS)))
    )
    majority_bits = F.aggregate(
        "votes",
        F.lit(0).cast("long"),
        lambda acc, vote_count: F.shiftleft(acc, 1).bitwiseOR(
            (2 * vote_count > F.col("n")).cast("long")
        ),
    )
    return (
        tokenized.select("doc_id", "text_hash", hashes)
        .groupBy("doc_id", "text_hash")
        .agg(votes.alias("votes"), F.count("*").alias("n"))
        .select("doc_id", "text_hash", majority_bits.alias("bits"))
    )


def close_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int | None = None,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all `source` < `target` pairs of `bits` within Hamming distance `max_distance`.

    Fingerprints are compared only within buckets of bounded size. Members of an oversized bucket
    share its key, so they can differ only in the remaining bits. Those bits form a new ring and the
    bucket is searched recursively. No pairs are missed, and keys get longer as the corpus grows.
    """
    num_segments = num_segments or max_distance + 1
    if not 0 <= max_distance < num_segments <= BITS:
        raise ValueError(
            "The ring needs more segments than max_distance, and at most one per bit"
        )
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments + 1)
    ]
    key_length = thresholds.count(0)
    # A bucket above this size has enough free bits for a ring without empty segments.
    max_bucket_size = max(bucket_size, 2**num_segments)
    bucket_cols = ["chain_no", "key"]

    pending, fixed_masks, pair_dfs = (
        distinct_fingerprints.withColumn("fixed", F.lit(0).cast("long")),
        [0],
        [],
    )
    while fixed_masks:
        chains = [
            (fixed_mask, chain)
            for fixed_mask in fixed_masks
            for chain in _chain_masks(fixed_mask, num_segments)
        ]
        chain_table = distinct_fingerprints.sparkSession.createDataFrame(
            [
                (chain_no, fixed_mask, fixed_mask | chain[key_length - 1], chain)
                for chain_no, (fixed_mask, chain) in enumerate(chains)
            ],
            "chain_no int, fixed long, key_mask long, chain array<long>",
        )
        bucketed = pending.join(F.broadcast(chain_table), "fixed").withColumn(
            "key", F.col("bits").bitwiseAND(F.col("key_mask"))
        )
        bucket_sizes = bucketed.groupBy(*bucket_cols, "key_mask").count()
        large_buckets = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_size), "large-buckets"
        )
        fixed_masks = [
            row.key_mask
            for row in large_buckets.select("key_mask").distinct().collect()
        ]
        with_counts = join_lookup(
            bucketed,
            large_buckets.drop("key_mask"),
            bucket_cols,
            ["bits"],
            "left",
            large_buckets,
        )
        small_bucket_rows = with_counts.filter(F.isnull("count"))
        pair_dfs.append(
            materialize(
                _find_pairs_in_buckets(small_bucket_rows, bucket_cols, thresholds),
                "close-pairs",
            )
        )
        if fixed_masks:
            large_bucket_rows = with_counts.filter(F.isnotnull("count")).select(
                "bits", "key_mask"
            )
            pending = materialize(
                large_bucket_rows.toDF("bits", "fixed").distinct(), "crowded"
            )
    return functools.reduce(DataFrame.union, pair_dfs).distinct()


def _chain_masks(fixed_mask: int, num_segments: int) -> list[list[int]]:
    """Return cumulative chain masks from each segment of the ring of bits outside `fixed_mask`."""
    # In a signed long the highest bit has a negative value.
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    free_bits = [value for value in bit_values if not fixed_mask & value]
    boundaries = [k * len(free_bits) // num_segments for k in range(num_segments + 1)]
    ring = [
        sum(free_bits[start:stop]) for start, stop in itertools.pairwise(boundaries)
    ]
    return [
        list(itertools.accumulate(ring[k:] + ring[:k], operator.or_))
        for k in range(num_segments)
    ]


def _find_pairs_in_buckets(
    bucketed: DataFrame, bucket_cols: list[str], thresholds: list[int]
) -> DataFrame:
    """Self-join buckets and filter by each chain's threshold, ending with full Hamming distance."""
    left = bucketed.select(*bucket_cols, "chain", F.col("bits").alias("source"))
    right = bucketed.select(*bucket_cols, F.col("bits").alias("target"))
    differing_bits = F.col("source").bitwiseXOR(F.col("target"))
    condition = F.col("source") < F.col("target")
    for index, threshold in enumerate(thresholds):
        if threshold:
            condition &= (
                F.bit_count(differing_bits.bitwiseAND(F.col("chain")[index]))
                <= threshold
            )
    return left.join(right, bucket_cols).filter(condition).select("source", "target")
