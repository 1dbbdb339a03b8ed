"""Tests for toxicity scoring, evaluated on held-out labels."""

import itertools
import math
import os
import random
import re
import string

import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from lakegauge.llm import queries
from lakegauge.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from lakegauge.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import LONG_TEXT, EDGE_CASE_ROWS, create_corpus

# Synthetic insults for these tests.
INSULTS = ["grubnik", "snarfwit", "plonkard"]


def generate_text(rng, n_insults=0, disguised=0):
    words = [f"w{rng.randrange(500)}" for _ in range(150)] + rng.choices(
        INSULTS, k=n_insults
    )
    words += [
        f"{rng.randrange(10**6)}muckle-headed-drossling" for _ in range(disguised)
    ]
    return " ".join(rng.sample(words, len(words)))


def generate_unspaced_text(rng, length, is_toxic):
    """Generate random Han text, with a synthetic insult in each phrase if `is_toxic` is set."""
    phrases = []
    for _ in range(length // 50):
        chars = "".join(
            chr(0x4E00 + int(rng.paretovariate(0.4)) % 3000) for _ in range(50)
        )
        offset = rng.randrange(46)
        phrases.append(
            chars[:offset] + "泥瓜呆螺" + chars[offset + 4 :] if is_toxic else chars
        )
    return "".join(phrases)


def reference_windows(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]{1,32}", text or "")
    for start in range(0, len(tokens), 32):
        words = tokens[start : start + 32]
        offsets = itertools.accumulate(
            (len(word.encode()) for word in words), initial=0
        )
        for _, window in itertools.groupby(
            zip(words, offsets), key=lambda pair: pair[1] // 384
        ):
            yield [word for word, _ in window]


def plain_saving(contents):
    """Return a function computing the bytes saved by the second zstd dictionary over the first."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=17, min_match=5
    )
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(content + bytes(16))
        dictionary.precompute_compress(compression_params=params)
        compressors.append(zstandard.ZstdCompressor(3, dictionary, params))
    return lambda data: len(compressors[0].compress(data)) - len(
        compressors[1].compress(data)
    )


def reference_codes(window):
    normalized = [
        word.lower().strip(string.punctuation + "¡¿«»‘’“”„…–—") for word in window
    ]
    codes = (
        xxhash.xxh3_64_digest(word[:5], 1) + xxhash.xxh3_64_digest(word)
        for word in normalized
    )
    return b"".join(codes).ljust(36 * 16, b"\0")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (i, generate_text(rng, 4 * (i % 8 == 0), 6 * (i % 8 == 4))) for i in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, None), (None, 1), (901, 0), (906, 0), (5000, 1)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity_model(create_corpus(spark, rows + EDGE_CASE_ROWS), labels_df)


def test_detects_insults_in_uppercase_and_at_end_of_long_text(spark, model):
    rng = random.Random(7)
    toxic_texts = [
        generate_text(rng, 4).upper().replace(" ", "!! "),
        f"{LONG_TEXT} {generate_text(rng, 40) * 2}",
    ]
    rows = [*enumerate(toxic_texts), (2, generate_text(rng, 0)), *EDGE_CASE_ROWS]
    scores = score_toxicity(create_corpus(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {0, 1}


def test_scores_match_reference_implementation(spark, model):
    rng, expected = random.Random(9), []
    texts = [
        generate_text(rng, insults, disguised)
        for insults in (0, 1, 9)
        for disguised in (0, 5)
    ]
    texts += [
        generate_unspaced_text(rng, 4000, True),
        f"{generate_text(rng, 3)} {'é' * 700} grubnik",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    score_text, score_codes = map(
        plain_saving, (model.dictionaries.of_text, model.dictionaries.of_codes)
    )
    for doc_id, text in rows:
        windows = list(reference_windows(text)) or [[]]
        is_toxic = [
            score_codes(reference_codes(window)) >= model.min_saving
            for window in windows
        ]
        bytes_saved = sum(score_text(" ".join(window).encode()) for window in windows)
        peak_count = max(
            sum(is_toxic[start : start + 8]) for start in range(len(is_toxic))
        )
        density, saving = (
            total / (len(windows) + 1) for total in (sum(is_toxic), max(bytes_saved, 0))
        )
        features = [1, math.sqrt(8 * density), math.sqrt(peak_count), saving]
        odds = math.exp(
            sum(x * w for x, w in zip(features, model.weights, strict=True))
        )
        expected.append((doc_id, odds / (1 + odds), len(windows), sum(is_toxic)))
    assert_same_rows(score_toxicity(create_corpus(spark, rows), model), expected)


@pytest.mark.parametrize("length, examples", [(400, 100), (4000, 12)])
def test_classifies_texts_without_whitespace(spark, length, examples):
    rng = random.Random(length)
    rows = [
        (i, generate_unspaced_text(rng, length, i % 2)) for i in range(examples + 100)
    ]
    labels_df = spark.range(examples).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    docs = create_corpus(spark, rows)
    scores_df = score_toxicity(docs, train_toxicity_model(docs, labels_df))
    assert scores_df.filter("(score >= 0.5) != (doc_id % 2 = 1)").count() <= 1


def test_learns_subword_patterns_from_unique_obfuscated_words(spark, model):
    docs = create_corpus(spark, [(1, generate_text(random.Random(8), disguised=6))])
    (row,) = score_toxicity(docs, model).collect()
    assert row.score > 0.5 and row.toxic_windows == 0


def test_single_class_or_empty_training_data_returns_default_model(spark):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for rows in ([(1, "grubnik")], []):
        assert (
            train_toxicity_model(create_corpus(spark, rows), labels_df)
            == ToxicityModel()
        )
        scores_df = score_toxicity(create_corpus(spark, rows), ToxicityModel())
        assert scores_df.filter("score < 0.5").count() == len(rows)


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    # Smaller scale factors have fewer than ten held-out toxic documents, too few to measure recall.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01
