"""Classify document quality by perplexity under an n-gram model trained on trusted text."""

import functools
import math
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm import kneser_ney
from lakegauge.llm.blocks import round_robin_partition, build_text_blocks
from lakegauge.llm.corpus import (
    language_or_unknown,
    materialize,
    materialize_at,
    text_hash,
    text_or_empty,
)
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import new_scratch_path, scratch_scope
from lakegauge.toolkit.sizing import fits_broadcast

ORDER = 3
FOLDS = 2
WAVES = 8
BINS_PER_NAT = 100

_NO_THRESHOLD_MESSAGE = "No trusted text is scored by a model of other trusted text, so there is no threshold"


@dataclass(frozen=True)
class PerplexityLimits:
    """Per-language threshold settings: a quantile of trusted perplexities, times `tolerance`.

    Each language's quantile is shrunk towards the pooled quantile of all languages, which has the
    weight of `prior_documents` documents. To allow for sampling noise, the mean cross-entropy of a
    text of n words may be a further `chance_nats` / sqrt(n) higher.
    """

    quantile: float = 0.99
    tolerance: float = 1.25
    chance_nats: float = 6.0
    prior_documents: float = 2.0


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = ORDER,
    limits: PerplexityLimits = PerplexityLimits(),
    require_trusted: bool = True,
) -> DataFrame:
    """Return the `perplexities` columns for each row, plus its `threshold` and a `kept` flag.

    The `doc_id` column of `trusted_ids` lists the training documents. A text is kept if its
    perplexity is at or below its language's threshold. Null is treated as a separate language, and
    a language without trusted documents uses the pooled threshold. A null or empty text has null
    perplexity and is not kept. Rows are scored independently, regardless of their ids, and empty
    input gives empty output. A very long text is scored whole by one task, using about 20 times its
    size in memory.

    Computing a threshold requires trusted text in both folds. Otherwise, if any text has words,
    this raises `ValueError`, or warns and keeps every such text when `require_trusted` is false.
    """
    distinct_trusted_ids = materialize(
        trusted_ids.select("doc_id").distinct(), "trusted-ids"
    )
    scores = perplexities(docs, distinct_trusted_ids, order)

    trusted_scores = scores.join(distinct_trusted_ids, "doc_id", "left_semi").dropna(
        subset="perplexity"
    )
    perplexity_bin = F.floor(F.log("perplexity") * BINS_PER_NAT).alias("bin")
    trusted_scores = trusted_scores.select(
        "lang", perplexity_bin, "text_hash"
    ).distinct()
    fold = F.pmod("text_hash", F.lit(FOLDS)).alias("fold")
    histogram = materialize(
        trusted_scores.groupBy("lang", "bin", fold).count(), "perplexity-histogram"
    )
    if histogram.select("fold").distinct().count() < FOLDS:
        return _with_null_threshold(scores, require_trusted)

    quantile = (F.percentile("bin", limits.quantile, F.col("count")) + 1) / BINS_PER_NAT
    (pooled_nats,) = histogram.select(quantile).first()
    lang_quantiles = histogram.groupBy("lang").agg(
        quantile.alias("nats"), F.sum("count").alias("documents")
    )
    weight = F.col("documents") / (F.col("documents") + limits.prior_documents)
    smoothed_nats = pooled_nats + F.zeroifnull(weight * (F.col("nats") - pooled_nats))
    noise_margin = limits.chance_nats / F.sqrt(F.greatest("n_words", F.lit(1)))
    threshold = limits.tolerance * F.exp(smoothed_nats + noise_margin)
    is_kept = F.coalesce(F.col("perplexity") <= threshold, F.lit(False))
    joined = join_lookup(scores, lang_quantiles, ["lang"], ["doc_id"], "left")
    return joined.select(
        *scores.columns, threshold.alias("threshold"), is_kept.alias("kept")
    )


def perplexities(
    docs: DataFrame, trusted_ids: DataFrame, order: int = ORDER, waves: int = WAVES
) -> DataFrame:
    """Return `doc_id`, `lang`, `text_hash`, `n_words` and out-of-fold `perplexity` for each row.

    Texts are split into two folds by hash, and each fold is scored by a model trained on the other
    fold's `trusted_ids`. This prevents leakage: no text is scored by a model trained on it or on an
    exact duplicate of it.

    A text's n-grams take several times its size. Each fold is therefore materialized once as
    compressed blocks and scored in at most `waves` passes, each of which releases its shuffle data
    before the next starts.
    """
    spark = docs.sparkSession
    lang = language_or_unknown().alias("lang")
    text = text_or_empty().alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), lang, text_hash(), text)
    passthrough_schema = "doc_id long, lang string, text_hash long"
    fold_col = F.pmod("text_hash", F.lit(FOLDS))
    fold_bytes = dict(
        texts.groupBy(fold_col).agg(F.sum(F.octet_length("text"))).collect()
    )
    trusted_ids = (
        F.broadcast(trusted_ids) if fits_broadcast(trusted_ids) else trusted_ids
    )

    wave_scores = []
    for fold in range(FOLDS):
        n_blocks = math.ceil(fold_bytes.get(fold, 0) / kneser_ney.BLOCK_BYTES)
        n_waves = max(min(waves, n_blocks // spark.sparkContext.defaultParallelism), 1)
        paths = [new_scratch_path(spark, "perplexities") for _ in range(n_waves)]
        with scratch_scope(spark):
            training_texts = texts.filter(fold_col != fold).join(
                trusted_ids, "doc_id", "left_semi"
            )
            model = kneser_ney.train(
                training_texts, order, math.ceil(n_blocks / n_waves)
            )
            blocks = build_text_blocks(
                texts.filter(fold_col == fold), kneser_ney.BLOCK_BYTES
            )
            blocks = materialize(
                blocks.withColumn("wave", round_robin_partition(n_waves)),
                "blocks",
                ["wave"],
            )
            for wave, path in enumerate(paths):
                wave_blocks = blocks.filter(F.col("wave") == wave)
                wave_scores.append(
                    materialize_at(
                        kneser_ney.score_blocks(wave_blocks, model, passthrough_schema),
                        path,
                    )
                )
    return functools.reduce(DataFrame.union, wave_scores)


def _with_null_threshold(scores: DataFrame, strict: bool) -> DataFrame:
    has_words = F.col("n_words") > 0
    if not scores.filter(has_words).isEmpty():
        if strict:
            raise ValueError(_NO_THRESHOLD_MESSAGE)
        warnings.warn(_NO_THRESHOLD_MESSAGE, stacklevel=3)
    return scores.withColumns(
        {"threshold": F.lit(None).cast("double"), "kept": has_words}
    )
