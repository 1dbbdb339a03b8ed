"""Discover all minimal keys of a table, of any size, without testing every column combination.

If two distinct rows match on a set of columns, any key containing that set must also include a
column on which they differ. The search starts with single columns and validates all candidates of
the same size in one pass. A non-unique candidate is extended by each column of such a difference
set, and extensions that contain a known key are pruned (based on Birnick et al., "Hitting Set
Enumeration with Partial Information for Unique Column Combination Discovery", 2020). Candidates
stay in a DataFrame and are never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import literal_column
from lakegauge.functions.values import null_if_missing
from lakegauge.lake import CHECKS_PER_ROW
from lakegauge.toolkit.joins import join_lookup, tiled_join
from lakegauge.toolkit.ordering import top_n_per_group
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import spread

WITNESSES_PER_CANDIDATE = 256
MAX_CHECKS_WITHOUT_PREFILTER = 2_000_000

_DIGEST_LENGTH = 64


def minimal_keys(
    df: DataFrame, prefilter_threshold: int = MAX_CHECKS_WITHOUT_PREFILTER
) -> DataFrame:
    """Return one row per minimal key, with its comma-separated `key_columns` and its `key_size`.

    Rows are deduplicated after normalizing null tokens, using null-safe equality. If the candidate
    count times the row count exceeds `prefilter_threshold`, candidates are first checked against
    the witness rows that ruled out earlier candidates.
    """
    rows = _distinct_rows(df)
    row_count = rows.count()
    column_indices = df.sparkSession.range(len(df.columns), numPartitions=1)
    candidates = column_indices.select(F.array(F.col("id").cast("int")).alias("places"))
    keys = candidates.limit(0)
    witness_rows = rows.limit(0)
    while candidate_count := candidates.count():
        if candidate_count * row_count > prefilter_threshold:
            witness_rows = materialize(witness_rows.distinct(), "witnesses")
            non_unique = _find_non_unique_candidates(
                candidates, candidate_count, witness_rows
            )
            remaining = materialize(
                candidates.join(non_unique, "places", "left_anti"), "candidates"
            )
            non_unique = non_unique.union(
                _find_non_unique_candidates(remaining, remaining.count(), rows)
            )
        else:
            non_unique = _find_non_unique_candidates(candidates, candidate_count, rows)
        witness_rows = witness_rows.union(non_unique.select(F.inline("witnesses")))
        keys = materialize(
            keys.union(candidates.join(non_unique, "places", "left_anti")), "keys"
        )
        candidates = _extend_candidates(non_unique, keys)

    column_names = F.transform("places", lambda index: F.lit(df.columns)[index])
    return keys.select(
        F.array_join(column_names, ",").alias("key_columns"),
        F.size("places").alias("key_size"),
    )


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Return distinct rows as `row_id` and `cells`, replacing long values with their SHA-256."""

    def normalize_cell(name: str) -> Column:
        text = null_if_missing(literal_column(name).cast("string"))
        return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
            F.sha2(text, 256)
        )

    rows = df.select(
        F.array(*map(normalize_cell, df.columns)).alias("cells")
    ).distinct()
    rows_with_id = rows.select(F.monotonically_increasing_id().alias("row_id"), "cells")
    return spread(materialize(rows_with_id, "rows"), "row_id")


def _find_non_unique_candidates(
    candidates: DataFrame, candidate_count: int, rows: DataFrame
) -> DataFrame:
    """Return non-unique column sets (`places`), each with two `witnesses` and their `difference`.

    Any two rows that match on the set are valid witnesses. The sampled pair that differs in the
    fewest columns is used, because it generates the fewest new candidates.
    """
    num_chunks = candidate_count // CHECKS_PER_ROW + 1
    checks = join_lookup(
        rows.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
        ),
        candidates.withColumn("chunk", F.pmod(F.hash("places"), F.lit(num_chunks))),
        keys=["chunk"],
        salt_by=["row_id"],
    )
    duplicate_pairs = (
        checks.groupBy(
            "places", F.transform("places", lambda index: F.get("cells", index))
        )
        .agg(F.min("row_id").alias("one"), F.max("row_id").alias("other"))
        .filter("one != other")
        .select("places", "one", "other")
    )
    sample_order = [F.xxhash64("one", "other")]
    sampled_pairs = top_n_per_group(
        duplicate_pairs, ["places"], sample_order, WITNESSES_PER_CANDIDATE, "draw_no"
    )
    witness_ids = sampled_pairs.select(
        "places", "one", F.explode(F.array("one", "other")).alias("row_id")
    )

    left_cells, right_cells = (F.col("witnesses")[side]["cells"] for side in (0, 1))
    diff_indices = F.transform(
        left_cells,
        lambda cell, index: F.when(~cell.eqNullSafe(right_cells[index]), index),
    )
    closest_pair = F.min_by(F.struct("difference", "witnesses"), F.size("difference"))
    non_unique = (
        join_lookup(rows, materialize(witness_ids, "witnesses"), ["row_id"], ["row_id"])
        .groupBy("places", "one")
        .agg(F.collect_list(F.struct("row_id", "cells")).alias("witnesses"))
        .withColumn("difference", F.array_compact(diff_indices))
        .groupBy("places")
        .agg(closest_pair.alias("closest"))
    )
    return materialize(non_unique.select("places", "closest.*"), "refuted")


def _extend_candidates(non_unique: DataFrame, keys: DataFrame) -> DataFrame:
    """Extend each non-unique candidate by one column and prune supersets of known keys.

    Any key contained in an extended candidate must include the added column.
    """
    extended = non_unique.select("places", F.explode("difference").alias("added"))
    extended = extended.withColumn(
        "places", F.sort_array(F.array_append("places", F.col("added")))
    )
    keys_by_column = keys.select(
        F.col("places").alias("key"), F.explode("places").alias("added")
    )
    candidate_key_pairs = tiled_join(
        extended, keys_by_column, ["added"], ["places"], ["key"]
    )
    non_minimal = candidate_key_pairs.filter(
        F.size(F.array_except("key", "places")) == 0
    )
    return materialize(
        extended.select("places").subtract(non_minimal.select("places")), "candidates"
    )
