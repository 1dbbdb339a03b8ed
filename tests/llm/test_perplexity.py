"""Test the n-gram model against a recursive Kneser-Ney reference and quality labels."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from lakegauge.llm import grams, kneser_ney, queries, shards
from lakegauge.llm.blocks import unpack_columns
from lakegauge.llm.perplexity import PerplexityLimits, classify_quality, perplexities
from lakegauge.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import EDGE_CASE_ROWS, create_corpus, split_words


def build_reference_model(counts, order, vocab_size):
    """Return a function giving the probability of an n-gram's last token given its context."""
    if order == 0:
        return lambda ngram: 1 / vocab_size
    lower_order_model = build_reference_model(
        Counter(ngram[1:] for ngram in counts), order - 1, vocab_size
    )
    n, discounts = Counter(counts.values()), [0, 0.5, 1, 1.5]
    if all(n[k] for k in (1, 2, 3, 4)):
        y = n[1] / (n[1] + 2 * n[2])
        estimated = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        discounts = [0, *estimated] if min(estimated) > 0 else discounts
    context_counts = defaultdict(int)
    discount_mass = defaultdict(float)
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
        discount_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        context = ngram[:-1]
        if not context_counts[context]:
            return lower_order_model(ngram[1:])
        return (
            discounted_count + discount_mass[context] * lower_order_model(ngram[1:])
        ) / context_counts[context]

    return probability


def extract_ngrams(text, order):
    tokens = ["start marker"] * (order - 1)
    for word, run in itertools.groupby(split_words(text)):
        tokens += [word, *(min(position, 7) for position in range(len(list(run)) - 1))]
    tokens.append("end marker")
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_scorer(training_texts, order):
    """Train a reference model and return a function that computes a text's perplexity."""
    counts = Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text, order)
    )
    vocab_size = len({ngram[-1] for ngram in counts}) + kneser_ney.UNKNOWN_WORDS
    model = build_reference_model(counts, order, vocab_size)

    def perplexity(text):
        neg_log_probs = [
            -math.log(model(ngram)) for ngram in extract_ngrams(text, order)
        ]
        return (
            math.exp(sum(neg_log_probs) / len(neg_log_probs))
            if split_words(text)
            else 0.0
        )

    return perplexity


def build_cross_fold_scorer(trusted_texts):
    """Return a perplexity scorer that uses the model trained on the other fold's trusted texts."""

    def assign_fold(text):
        return xxhash.xxh64_intdigest((text or "").encode(), 42) % 2

    scorers = [
        build_reference_scorer([t for t in trusted_texts if assign_fold(t) != fold], 3)
        for fold in (0, 1)
    ]
    return lambda text: scorers[assign_fold(text)](text)


def assert_same_scores(scores_df, expected):
    scores_df = scores_df.select("doc_id", "n_words", F.zeroifnull("perplexity"))
    actual = sorted(map(tuple, scores_df.collect()), key=repr)
    assert actual == [
        (*row[:2], pytest.approx(row[2], 1e-5)) for row in sorted(expected, key=repr)
    ]


@pytest.mark.parametrize(
    "block_bytes", [2**22, 2**14], ids=["one wave", "waves and hops"]
)
def test_perplexities_are_computed_out_of_fold(
    spark, small_texts, monkeypatch, block_bytes
):
    monkeypatch.setattr(kneser_ney, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    rows = [*small_texts.items(), *EDGE_CASE_ROWS]
    trusted_ids = [*range(120), 901, 906]
    perplexity = build_cross_fold_scorer(
        [text for doc_id, text in rows if doc_id in trusted_ids]
    )
    trusted_df = spark.createDataFrame(zip(trusted_ids), "doc_id long")
    scores_df = perplexities(create_corpus(spark, rows), trusted_df, waves=2)
    assert_same_scores(
        scores_df, [(doc_id, len(split_words(t)), perplexity(t)) for doc_id, t in rows]
    )


@pytest.mark.parametrize("order", [1, 5])
def test_other_ngram_orders_match_reference(spark, small_texts, order):
    rows = list(small_texts.items())[:60]
    model = kneser_ney.train(create_corpus(spark, rows[:40]), order, shards=7)
    perplexity = build_reference_scorer([text for _, text in rows[:40]], order)
    scores_df = kneser_ney.score(create_corpus(spark, rows), model)
    assert_same_scores(
        scores_df,
        [(doc_id, len(split_words(text)), perplexity(text)) for doc_id, text in rows],
    )


def test_conditional_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "UNKNOWN_WORDS", 1)
    rng, words = random.Random(5), list("abcdefgh")
    training_texts = [
        " ".join(rng.choices(words, range(1, 9), k=rng.randrange(9))) for _ in range(60)
    ]
    counts = Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text, 3)
    )
    vocab = {ngram[-1] for ngram in counts} | {"unknown"}
    probability = build_reference_model(counts, 3, len(vocab))
    for context in itertools.product(vocab, repeat=2):
        assert sum(probability((*context, token)) for token in vocab) == pytest.approx(
            1
        )

    rows = list(
        enumerate(map(" ".join, itertools.product([*words, "unknown"], repeat=3)))
    )
    model = kneser_ney.train(
        create_corpus(spark, enumerate(training_texts)), order=3, shards=3
    )
    perplexity = build_reference_scorer(training_texts, 3)
    scores_df = kneser_ney.score(create_corpus(spark, rows), model)
    assert_same_scores(
        scores_df, [(doc_id, 3, perplexity(text)) for doc_id, text in rows]
    )


def test_model_contains_all_ngrams_and_is_not_reshuffled(spark, small_texts, capsys):
    docs = create_corpus(spark, small_texts.items())
    model = kneser_ney.train(docs, order=3, shards=8)
    shard_sizes = Counter()
    for shard, counts in zip(*model.table.toArrow().columns, strict=True):
        shard_sizes[shard.as_py()] += sum(
            grams.ngram_lengths(unpack_columns(counts)[0]) == 3
        )
    assert shard_sizes.total() == len(
        {ngram for t in small_texts.values() for ngram in extract_ngrams(t, 3)}
    )
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.1 * min(
        shard_sizes.values()
    )

    kneser_ney.score(docs, model).explain()
    plan = capsys.readouterr().out
    # Expect one exchange each for the lookup requests, the responses and the requesting blocks.
    assert "Bucketed: true" in plan and plan.count("Exchange") == 3


def test_repeated_words_are_tokenized_by_position_in_run():
    tokens, _ = grams.tokenize(pa.array(["a b b b", "b a a"]), order=1)
    first, second = tokens[:5], tokens[5:]
    assert (first[1], first[0], first[2], first[4]) == tuple(second)
    assert len(set(first)) == 5


def test_thresholds_from_small_trusted_set_reject_low_quality_text(
    spark, medium_tables
):
    def log_perplexity_quantile(texts):
        bins = [math.floor(100 * math.log(perplexity(text))) for text in texts]
        return (float(np.quantile(bins, limits.quantile)) + 1) / 100

    limits = PerplexityLimits()
    rows = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    quality = {label["doc_id"]: label["quality"] for label in labels}
    rows = [(r["doc_id"], r["lang"], r["text"]) for r in rows if r["doc_id"] in quality]
    good_by_lang = {
        lang: [r for r in rows if r[1] == lang and quality[r[0]]]
        for lang in ("en", "fr")
    }
    trusted_rows = good_by_lang["en"][:24] + good_by_lang["fr"][:5]
    perplexity = build_cross_fold_scorer([text for _, _, text in trusted_rows])
    pooled_quantile = log_perplexity_quantile({text for _, _, text in trusted_rows})
    expected = []
    lang_quantiles = defaultdict(lambda: pooled_quantile)
    for lang in good_by_lang:
        texts = {text for _, row_lang, text in trusted_rows if row_lang == lang}
        lang_quantiles[lang] += (
            (log_perplexity_quantile(texts) - pooled_quantile)
            * len(texts)
            / (len(texts) + limits.prior_documents)
        )
    for doc_id, lang, text in rows:
        noise_margin = limits.chance_nats / math.sqrt(max(len(split_words(text)), 1))
        threshold = limits.tolerance * math.exp(lang_quantiles[lang] + noise_margin)
        expected.append((doc_id, threshold, 0 < perplexity(text) <= threshold))

    docs, trusted_df = (
        spark.createDataFrame(r, ["doc_id", "lang", "text"])
        for r in (rows, trusted_rows)
    )
    assert_same_rows(
        classify_quality(docs, trusted_df).select("doc_id", "threshold", "kept"),
        expected,
    )
    kept_by_id = {doc_id: is_kept for doc_id, _, is_kept in expected}
    low_quality_kept = [
        kept_by_id[doc_id] for doc_id in kept_by_id if not quality[doc_id]
    ]
    high_quality_kept = [
        kept_by_id[row[0]] for lang_rows in good_by_lang.values() for row in lang_rows
    ]
    assert lang_quantiles["en"] != lang_quantiles["fr"]
    assert sum(low_quality_kept) < 0.3 * len(low_quality_kept) and sum(
        high_quality_kept
    ) > 0.95 * len(high_quality_kept)


def test_drops_low_quality_and_keeps_high_quality_text(spark, medium_tables):
    result_df = queries.quality_classifier(spark, medium_tables)
    labelled_df = result_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_empty_trusted_set_requires_opt_in_and_keeps_non_blank_documents(spark):
    docs = create_corpus(spark, EDGE_CASE_ROWS, lang=None)
    empty_trusted_df = create_corpus(spark, [])
    with pytest.raises(ValueError, match="no threshold"):
        classify_quality(docs, empty_trusted_df)
    with pytest.warns(match="no threshold"):
        result_df = classify_quality(docs, empty_trusted_df, require_trusted=False)
    expected = [(doc_id, bool(split_words(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)


def test_empty_corpus(spark):
    assert classify_quality(
        create_corpus(spark, []), create_corpus(spark, [])
    ).isEmpty()
