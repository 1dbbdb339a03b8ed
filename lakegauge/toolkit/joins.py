"""Skew-resistant joins that salt hot keys to spread their rows across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.toolkit.sizing import fits_broadcast, get_shuffle_partitions

FILTER_WORDS = 2**20
LOOKUP_ROWS_PER_SALT = 1000
STREAM_SALT_BUCKETS = 64
TILE_ROWS = 256
UNTILED_PAIRS = 100_000
PAIRS_PER_TASK = 5_000_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame to a `lookup` table that has few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise, rows with skewed keys are salted
    with a hash of the `salt_by` columns, and lookup rows are replicated for those keys only. `how`
    is inner, left, left_semi or left_anti. Pass precomputed row counts per key as `key_counts` (the
    keys and `count`) to save a scan of `rows`. For streams, skew is not known in advance, so all
    keys are salted.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    salted_df, replicated_lookup = salt_join_sides(
        rows, lookup, keys, salt_by, key_counts
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner `join_lookup` where few `rows` match, prefiltering to reduce the shuffle."""
    if not fits_broadcast(lookup):
        rows = prefilter_by_bloom(rows, lookup, keys)
    return join_lookup(rows, lookup, keys, salt_by, key_counts=key_counts)


def left_join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys` unique in `rows`, where few match. Only possible matches are shuffled."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    probed_df, might_match = with_bloom_filter(rows, lookup, keys)
    unmatched_df, candidates_df = (
        probed_df.filter(condition).select(*rows.columns)
        for condition in (~might_match, might_match)
    )
    joined_df = candidates_df.join(lookup.hint("merge"), list(keys), "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def anti_join_sparse(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join on `keys` unique in `rows`, where few match. Only possible matches are shuffled."""
    if fits_broadcast(exclusions):
        return rows.join(F.broadcast(exclusions), list(keys), "left_anti")
    probed_df, might_match = with_bloom_filter(rows, exclusions, keys)
    unmatched_df, candidates_df = (
        probed_df.filter(condition).select(*rows.columns)
        for condition in (~might_match, might_match)
    )
    return candidates_df.join(
        exclusions.hint("merge"), list(keys), "left_anti"
    ).unionByName(unmatched_df)


def prefilter_by_bloom(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` with a Bloom filter of the `keys` in `lookup`. False positives may remain.

    `FILTER_WORDS` bounds the broadcast size. With hundreds of millions of keys, the filter
    saturates and every row passes.
    """
    probed_df, might_match = with_bloom_filter(rows, lookup, keys)
    return probed_df.filter(might_match).select(*rows.columns)


def with_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter of the `keys` in `lookup` and join each row to its filter word.

    Return the joined DataFrame and a predicate that is true for rows that might match.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    cast_keys_df = lookup.select(
        *(F.col(key).cast(dict(rows.dtypes)[key]) for key in keys)
    )
    bloom_filter = cast_keys_df.groupBy(word_index).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    # Use a filter instead of a semi-join, which would make Spark compute the keys twice.
    probed_df = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed_df, F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0


def salt_join_sides(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: Sequence[str],
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a shuffled `join_lookup`, with `_salt` added as an extra join key."""
    tasks = get_shuffle_partitions(rows.sparkSession)
    if rows.isStreaming:
        num_salts = F.lit(min(tasks, STREAM_SALT_BUCKETS))
        rows, lookup = (
            side.withColumn("_slices", num_salts) for side in (rows, lookup)
        )
    else:
        key_counts = rows.groupBy(*keys).count() if key_counts is None else key_counts
        skewed_keys = _find_skewed_keys(
            key_counts, keys, tasks, LOOKUP_ROWS_PER_SALT, max_slices=tasks
        )
        rows, lookup = (side.join(skewed_keys, keys, "left") for side in (rows, lookup))
    salted_df = rows.withColumn("_salt", _hash_salt(salt_by)).drop("_slices")
    replicated_lookup = (
        lookup.withColumn("_salt", _explode_salts()).drop("_slices").hint("merge")
    )
    return salted_df, replicated_lookup


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id_cols: Sequence[str],
    right_id_cols: Sequence[str],
    max_pairs: float = math.inf,
) -> DataFrame:
    """Run a many-to-many inner join, splitting skewed keys into tiles.

    The output can be far larger than the inputs, which adaptive query execution cannot predict.
    The task count is therefore derived from the output size, and each skewed key is split into a
    grid by hashing each side's ID columns, with the tiles distributed across tasks. Both inputs are
    scanned several times and should be cheap to compute or materialized. Pass a known upper bound
    on the output row count as `max_pairs` to skip the counting pass for small joins.
    """
    keys = list(keys)
    if max_pairs <= UNTILED_PAIRS:
        return left.join(right, keys)
    right_count = F.count_if("on_right")
    key_counts = (
        left.select(*keys, F.lit(False).alias("on_right"))
        .union(right.select(*keys, F.lit(True)))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("count"),
            ((F.count("*") - right_count) * right_count).alias("pairs"),
        )
    )
    pair_count = key_counts.select(F.sum("pairs")).first()[0] or 0
    if pair_count <= UNTILED_PAIRS:
        return left.join(right, keys)

    tasks = max(
        left.sparkSession.sparkContext.defaultParallelism, pair_count // PAIRS_PER_TASK
    )
    skewed_keys = _find_skewed_keys(
        key_counts, keys, tasks, TILE_ROWS, max_slices=2 * math.isqrt(tasks) + 2
    )
    tile_keys = [*keys, "_tile_row", "_tile_column"]

    def assign_tiles(
        side: DataFrame, id_cols: Sequence[str], hashed_col: str, exploded_col: str
    ) -> DataFrame:
        salted_df = side.join(skewed_keys, keys, "left").withColumn(
            hashed_col, _hash_salt(id_cols)
        )
        return (
            salted_df.withColumn(exploded_col, _explode_salts())
            .drop("_slices")
            .repartition(tasks, *tile_keys)
        )

    return (
        assign_tiles(left, left_id_cols, "_tile_row", "_tile_column")
        .join(
            assign_tiles(right, right_id_cols, "_tile_column", "_tile_row").hint(
                "merge"
            ),
            tile_keys,
        )
        .drop("_tile_row", "_tile_column")
    )


def _find_skewed_keys(
    key_counts: DataFrame,
    keys: list[str],
    tasks: int,
    rows_per_salt: int,
    max_slices: int,
) -> DataFrame:
    """Return the skewed keys and their salt bucket counts (`_slices`), marked for broadcast.

    At most `tasks` keys are returned, which bounds the broadcast size. A key beyond that limit has
    less than one task's share of the rows and is joined without salting.
    """
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_slices)).cast(
        "int"
    )
    skewed_keys = key_counts.filter(F.col("count") > rows_per_salt).orderBy(
        F.desc("count"), *keys
    )
    return F.broadcast(
        skewed_keys.limit(tasks).select(*keys, num_salts.alias("_slices"))
    )


def _hash_salt(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.coalesce("_slices", F.lit(1))).cast("int")


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
