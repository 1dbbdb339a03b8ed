"""An interpolated modified Kneser-Ney word language model, stored as a sharded count table.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998.
Every word and n-gram in the training text is counted, without pruning. The table is bucketed by
shard and never shuffled: scoring joins it with the distinct n-grams of each text block, so only
those n-grams and their counts are shuffled.

Most n-grams are singletons. A singleton has exactly one preceding and one following word, so only
its key needs storing. Only repeated n-grams, whose contexts and suffixes are also repeated, need
the joins that convert raw occurrence counts into the model's adjusted counts.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm import grams
from lakegauge.llm.batches import Columns, map_rows, lengths_to_offsets
from lakegauge.llm.blocks import (
    deserialize_block,
    pack_columns,
    build_text_blocks,
    unpack_columns,
)
from lakegauge.llm.corpus import bucketed_table, materialize
from lakegauge.llm.shards import (
    CELL_SCHEMA,
    KeyGroups,
    EntryLayout,
    ShardRouting,
    response_schema,
    decode_responses,
    with_responses,
)
from lakegauge.toolkit.scratch import new_scratch_path, scratch_scope

BLOCK_BYTES = 4 * 1024**2
SHARDS_PER_BUCKET = 3
# Maximum number of training waves. Each wave releases its shuffle data before the next starts.
TRAINING_WAVES = 3
# Discounts for counts of 1, 2 and 3+, used when there are too few rare n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Unigrams are interpolated with a uniform distribution over the vocabulary plus this many words.
UNKNOWN_WORDS = 10**7

# `count` is the n-gram's adjusted count. With the n-gram as context, `total` sums the counts of its
# one-word extensions and `freed` sums their discounts, in units of the discount for a count of 1.
_NGRAM_STAT_COLUMNS = ("count", "total", "freed")
_OCCURRENCE_LAYOUT = EntryLayout(reducers=(np.minimum, np.add))
_KEY_LAYOUT = EntryLayout()
_TABLE_SCHEMA = "shard int, counts binary, singles array<long>, repeated binary"

Discounts = tuple[float, float, float]


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, whose `table` has two rows of packed `counts` per `shard`, sorted by key.

    One row holds only the keys of singletons, whose statistics are all 1. The other holds the keys
    and statistics of all other n-grams. `discounts` is ordered by n-gram length, starting at 1.
    """

    routing: ShardRouting
    table: DataFrame
    discounts: list[Discounts]
    vocabulary: int


def train(texts: DataFrame, order: int, shards: int = 1) -> KneserNeyModel:
    """Train a model on the `text` column, with one shard per `BLOCK_BYTES` and at least `shards`."""
    if not 1 <= order <= grams.MAX_ORDER:
        raise ValueError(
            f"The order of an n-gram model is between 1 and {grams.MAX_ORDER}"
        )
    spark = texts.sparkSession
    cores = spark.sparkContext.defaultParallelism
    path = new_scratch_path(spark, "gram-counts")
    with scratch_scope(spark):
        blocks = materialize(
            build_text_blocks(texts.select("text"), BLOCK_BYTES), "training-blocks"
        )
        n_texts, total_bytes = (
            total or 0 for total in blocks.groupBy().sum("rows", "bytes").first()
        )
        n_blocks = math.ceil(total_bytes / BLOCK_BYTES)
        routing = ShardRouting.to(max(shards, n_blocks))
        n_buckets = max(routing.shards // SHARDS_PER_BUCKET, min(routing.shards, cores))
        n_waves = max(min(TRAINING_WAVES, n_blocks // cores), 1)
        with bucketed_table(spark, path, "shard", n_buckets) as table:
            for wave in range(n_waves):
                cells = _count_occurrences(blocks, order, routing, wave, n_waves)
                table.append(
                    routing.by_shard(cells).applyInArrow(
                        _merge_occurrences, _TABLE_SCHEMA
                    )
                )

            adjusted_counts = materialize(
                _with_adjusted_counts(_extract_repeated_ngrams(table.read())),
                "repeated-grams",
            )
            count_of_counts, n_targets = _compute_count_of_counts(
                table.read(), adjusted_counts
            )
            discounts = [
                estimate_discounts(
                    [count_of_counts[length, count] for count in (1, 2, 3, 4)]
                )
                for length in range(1, order + 1)
            ]
            contexts = spark.createDataFrame(
                _build_context_only_ngrams(order, n_texts, n_targets)
            )
            stats = _with_ngram_stats(
                adjusted_counts.unionByName(contexts, True), discounts
            )
            stats = stats.withColumn("shard", routing.shard_of(F.col("key")))
            table.append(
                routing.by_shard(stats).applyInArrow(_pack_ngram_stats, _TABLE_SCHEMA)
            )
            vocab_size = sum(
                n_ngrams
                for (length, _), n_ngrams in count_of_counts.items()
                if length == 1
            )
            return KneserNeyModel(
                routing, table.read().select("shard", "counts"), discounts, vocab_size
            )


def estimate_discounts(seen: list[int]) -> Discounts:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if not all(seen):
        return FALLBACK_DISCOUNTS
    scale = seen[0] / (seen[0] + 2 * seen[1])
    discounts = tuple(k - (k + 1) * scale * seen[k] / seen[k - 1] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def score(texts: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Replace each row's `text` with `n_words` and `perplexity`. See `score_blocks`."""
    blocks = materialize(build_text_blocks(texts, BLOCK_BYTES), "blocks")
    return score_blocks(blocks, model, texts.drop("text").schema.toDDL())


def score_blocks(
    blocks: DataFrame, model: KneserNeyModel, passthrough_schema: str
) -> DataFrame:
    """Compute `n_words` and `perplexity` per document in materialized `build_text_blocks` output.

    `passthrough_schema` describes the columns other than `text`, which are returned unchanged.
    Perplexity is null for a text without words. Each shard serves the lookups of all blocks at
    once, so pass no more blocks than there are shards.
    """
    routing = model.routing
    discounts = model.discounts
    order = len(model.discounts)
    uniform_prob = 1 / (model.vocabulary + UNKNOWN_WORDS)

    def build_requests(block: pa.StructScalar) -> Iterator[Columns]:
        keys, _ = _build_lookup_keys(
            deserialize_block(block["documents"])["text"], order
        )
        keys.sort()
        distinct_keys = keys[np.append(True, keys[1:] != keys[:-1])]
        yield routing.cells(block["block"].as_py(), distinct_keys[:, None])

    def join_counts(asked: DataFrame) -> DataFrame:
        cogrouped = asked.groupBy("shard").cogroup(model.table.groupBy("shard"))
        return cogrouped.applyInArrow(_look_up_ngram_stats, response_schema(asked))

    def compute_perplexity(block: pa.Table, responses: pa.Table) -> pa.Table:
        documents = deserialize_block(block["documents"][0])
        keys, n_words = _build_lookup_keys(documents["text"], order)
        found, values = decode_responses(responses, np.float32)
        stats = np.append(
            np.zeros(len(_NGRAM_STAT_COLUMNS), np.float32), values
        ).reshape(-1, len(_NGRAM_STAT_COLUMNS))
        rows = (np.cumsum(found, dtype=np.int32) * found).take(
            KeyGroups(keys[:, None]).places()
        )
        probabilities = _compute_token_probabilities(
            stats, rows, discounts, uniform_prob
        )
        surprisal = -np.log(probabilities.take(grams.target_positions(n_words, order)))
        cross_entropy = np.add.reduceat(
            surprisal, lengths_to_offsets(n_words + 1)[:-1]
        ) / (n_words + 1)
        scored = (
            pa.table(documents).drop_columns("text").append_column("n_words", [n_words])
        )
        return scored.append_column(
            "perplexity", pa.array(np.exp(cross_entropy), mask=n_words == 0)
        )

    blocks = blocks.select("block", "documents")
    responses = routing.answered(
        map_rows(blocks, build_requests, CELL_SCHEMA), _KEY_LAYOUT, join_counts
    )
    blocks_with_responses = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    return blocks_with_responses.applyInArrow(
        compute_perplexity, f"{passthrough_schema}, n_words long, perplexity double"
    )


def _count_occurrences(
    blocks: DataFrame, order: int, routing: ShardRouting, wave: int, waves: int
) -> DataFrame:
    """Return cells of (n-gram key, context key, occurrence count) for one wave's shards."""

    def count_ngrams(block: pa.StructScalar) -> Iterator[Columns]:
        tokens, n_words = grams.tokenize(
            deserialize_block(block["documents"])["text"], order
        )
        keys_by_length = grams.ngram_keys(tokens, order)
        positions = grams.target_positions(n_words, order)
        entries = []
        for keys, context_keys in zip(
            keys_by_length, [np.zeros_like(tokens), *keys_by_length[:-1]], strict=True
        ):
            wave_positions = positions[
                routing.range_of(keys.take(positions), routing.hops) % waves == wave
            ]
            ones = np.ones(len(wave_positions), np.uint64)
            entries.append(
                np.column_stack(
                    [
                        keys.take(wave_positions),
                        context_keys.take(wave_positions - 1),
                        ones,
                    ]
                )
            )
        yield routing.cells(
            block["block"].as_py(), _OCCURRENCE_LAYOUT.combined(np.vstack(entries))[0]
        )

    cells = map_rows(blocks.select("block", "documents"), count_ngrams, CELL_SCHEMA)
    return routing.delivered(cells, _OCCURRENCE_LAYOUT)


def _merge_occurrences(cells: pa.Table) -> pa.Table:
    """Merge a shard's cells into singleton keys, singleton counts by length and repeated n-grams."""
    entries, _ = _OCCURRENCE_LAYOUT.combined(_OCCURRENCE_LAYOUT.entries_of(cells))
    is_singleton = entries[:, 2] == 1
    singletons, (key, context, occurrences) = (
        entries[:, 0][is_singleton],
        entries[~is_singleton].T,
    )
    return pa.table(
        {
            "shard": cells["shard"][:1],
            "counts": [pack_columns({"key": singletons})],
            "singles": [np.bincount(grams.ngram_lengths(singletons), minlength=1)],
            "repeated": [
                pack_columns({"key": key, "context": context, "seen": occurrences})
            ],
        }
    )


def _extract_repeated_ngrams(table: DataFrame) -> DataFrame:
    """Return one row per n-gram that occurs more than once, with its raw count as `seen`."""

    def unpack_shard(shard: pa.StructScalar) -> Iterator[Columns]:
        key, context, occurrences = unpack_columns(shard["repeated"])
        columns = (key, context, grams.suffix_keys(key, context), occurrences)
        yield *(column.view(np.int64) for column in columns), grams.ngram_lengths(key)

    schema = "key long, context long, suffix long, seen long, length int"
    return map_rows(table.select("repeated"), unpack_shard, schema)


def _with_adjusted_counts(repeated: DataFrame) -> DataFrame:
    """Add the adjusted `count`: below the highest order, the number of distinct preceding words."""
    duplicate_counts = (
        repeated.groupBy("suffix").agg(F.sum(F.col("seen") - 1)).toDF("key", "again")
    )
    count = (F.col("seen") - F.zeroifnull("again")).alias("count")
    return repeated.join(duplicate_counts, "key", "left").select(
        "key", "context", "length", "seen", count
    )


def _compute_count_of_counts(
    table: DataFrame, counted: DataFrame
) -> tuple[Counter, int]:
    """Return the number of n-grams per (length, count capped at 5) and of predicted tokens."""
    singletons = table.select(F.posexplode("singles")).select(
        "pos", F.lit(1), "col", "col"
    )
    repeated = counted.select("length", F.least("count", F.lit(5)), F.lit(1), "seen")
    combined = singletons.union(repeated).toDF("length", "count", "grams", "seen")
    totals = combined.groupBy("length", "count").sum("grams", "seen").collect()
    count_of_counts = Counter(
        {(length, count): n_ngrams for length, count, n_ngrams, _ in totals}
    )
    return count_of_counts, sum(
        occurrences for length, _, _, occurrences in totals if length == 1
    )


def _build_context_only_ngrams(order: int, n_texts: int, n_targets: int) -> pa.Table:
    """Build the contexts that are never predicted: the empty n-gram and runs of start markers."""
    start_keys = (
        grams.ngram_keys(grams.marker_keys(grams.START), order - 1)
        .ravel()
        .view(np.int64)
    )
    occurrences = [n_targets, *[n_texts] * len(start_keys)]
    return pa.table(
        {
            "key": [0, *start_keys],
            "length": np.arange(order, dtype=np.int32),
            "seen": occurrences,
        }
    )


def _with_ngram_stats(counted: DataFrame, discounts: list[Discounts]) -> DataFrame:
    """Return each n-gram's `key` and statistics. Extensions not in `counted` are singletons."""
    count = F.col("count")
    extensions = counted.dropna(subset="context").groupBy(F.col("context").alias("key"))
    extensions = extensions.agg(
        F.sum("seen").alias("extended"),
        F.sum(count).alias("their_total"),
        *(F.count_if(F.least(count, F.lit(3)) == k).alias(f"n{k}") for k in (1, 2, 3)),
    )
    n_singletons = F.col("seen") - F.col("extended")
    discount = F.get(
        F.lit([list(order_discounts) for order_discounts in discounts]), "length"
    )
    backoff_mass = n_singletons + sum(
        F.col(f"n{k}") * discount[k - 1] / discount[0] for k in (1, 2, 3)
    )
    total = n_singletons + F.col("their_total")
    joined = counted.join(extensions, "key", "left").fillna(0)
    stats = (stat.cast("float") for stat in (count, total, F.zeroifnull(backoff_mass)))
    return joined.select("key", *stats).toDF("key", *_NGRAM_STAT_COLUMNS)


def _pack_ngram_stats(rows: pa.Table) -> pa.Table:
    keys = rows["key"].to_numpy().view(np.uint64)
    sort_order = KeyGroups(keys[:, None]).order
    columns = {
        "key": keys[sort_order],
        **{name: rows[name].to_numpy()[sort_order] for name in _NGRAM_STAT_COLUMNS},
    }
    null_columns = {
        "singles": pa.nulls(1, pa.list_(pa.int64())),
        "repeated": pa.nulls(1, pa.binary()),
    }
    return pa.table(
        {"shard": rows["shard"][:1], "counts": [pack_columns(columns)], **null_columns}
    )


def _build_lookup_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the empty n-gram and all n-grams ending at each token, and word counts."""
    tokens, n_words = grams.tokenize(texts, order)
    return np.append(np.uint64(0), grams.ngram_keys(tokens, order)), n_words


def _look_up_ngram_stats(asked: pa.Table, shard: pa.Table) -> pa.Table:
    keys = _KEY_LAYOUT.entries_of(asked).ravel()
    rows = np.zeros(len(keys), np.int32)
    stats = np.ones((2, len(_NGRAM_STAT_COLUMNS)), np.float32)
    for packed in shard["counts"] if len(keys) else []:
        stored_keys, *stored_stats = unpack_columns(packed)
        if len(stored_keys):
            positions = np.searchsorted(stored_keys[:-1], keys)
            matches = np.flatnonzero(stored_keys.take(positions) == keys)
            rows[matches] = positions.take(matches) + len(stats) if stored_stats else 1
            stats = (
                np.vstack([stats, np.column_stack(stored_stats)])
                if stored_stats
                else stats
            )
    found = rows > 0
    return with_responses(asked, found, stats.take(rows[found], axis=0))


def _compute_token_probabilities(
    stats: np.ndarray, rows: np.ndarray, discounts: list[Discounts], uniform_prob: float
) -> np.ndarray:
    """Compute each token's probability. `rows` maps the `_build_lookup_keys` keys into `stats`."""
    _, total, backoff_mass = stats[rows[0]]
    rows_by_length = rows[1:].reshape(len(discounts), -1)
    probabilities = np.full(rows_by_length.shape[1], uniform_prob)
    for ngram_rows, discount in zip(rows_by_length, discounts, strict=True):
        count, *context_stats = stats.take(ngram_rows, axis=0).T
        numerator = count - np.array([0, *discount]).take(
            np.minimum(count, 3).astype(np.intp)
        )
        numerator += discount[0] * probabilities * backoff_mass
        probabilities = np.where(
            total > 0, numerator / np.maximum(total, 1), probabilities
        )
        total, backoff_mass = (np.roll(stat, 1) for stat in context_stats)
    return probabilities
