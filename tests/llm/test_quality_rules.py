"""Tests for text statistics and Jensen-Shannon distances against a Python reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from lakegauge.llm import queries
from lakegauge.llm.quality_rules import (
    CHARACTER_CLASSES,
    QualityRules,
    apply_quality_rules,
    with_text_statistics,
)
from lakegauge.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_corpus,
    split_words,
)


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, t in enumerate(trigrams) if counts[t] > 1 for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def distance(counts, usual):
    frequencies = [count / sum(counts) for count in counts]
    pairs = [*zip(frequencies, usual), *zip(usual, frequencies)]
    divergence = sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2
    return math.sqrt(
        max(divergence - (len(counts) - 1) / (8 * math.log(2) * sum(counts)), 0)
    )


def test_statistics_match_reference_on_random_and_edge_case_texts(spark, small_texts):
    rng = random.Random(4)
    fragments = ["a ", "b ", "cé ", "d\n", "\n", "\r\n", "#<", " ", "𠮷 "]
    rows = [(i, "".join(rng.choices(fragments, k=i % 150))) for i in range(1000, 1300)]
    rows += [*small_texts.items(), *EDGE_CASE_ROWS]
    result_df = apply_quality_rules(create_corpus(spark, rows, lang=None))
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select(result_df.columns[:7]), expected)
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_distance_baseline_is_mean_of_distinct_texts_per_language(spark):
    texts = ["a " * 60 + "b " * 40, "a " * 20 + "b " * 20 + "7 " * 60]
    rules = QualityRules(max_repeat_percent=100, common_words=2, prior_documents=0)
    docs = create_corpus(
        spark, [(1, texts[0]), (2, texts[1]), (3, texts[0]), (4, "7 7")]
    )
    docs = docs.union(create_corpus(spark, [(5, texts[1])], lang="rare"))
    actual = {
        row.doc_id: row[-3:] for row in apply_quality_rules(docs, rules).collect()
    }
    char_dist = distance([40, 100, 0, 0, 0, 60, 0], [0.35, 0.5, 0, 0, 0, 0.15, 0])
    word_dist = distance([20, 20, 60], [0.4, 0.3, 0.3])
    assert actual[2][1:] == pytest.approx((char_dist, word_dist), abs=1e-4)
    assert [actual[doc_id][0] for doc_id in (1, 2, 3)] == [False, True, False]
    assert (actual[4], actual[5]) == ((False, None, None), (True, 0, 0))


def count_char_classes(text):
    counts = []
    for pattern in CHARACTER_CLASSES.values():
        text, count = regex.subn(f"[{pattern}]", "", text)
        counts.append(count)
    return *counts, len(text)


def reference_verdicts(rows):
    """Yield (doc_id, (kept, character distance, word distance)) for rows passing the base rules."""
    histograms = {}
    for lang in {lang for *_, lang in rows}:
        lang_texts = {
            doc_id: text for doc_id, text, doc_lang in rows if doc_lang == lang
        }
        counts = Counter(
            word for text in lang_texts.values() for word in split_words(text)
        )
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:32]
        for doc_id, text in lang_texts.items():
            if not reference_statistics(text)[-1]:
                top_counts = [split_words(text).count(word) for word in top_words]
                word_hist = *top_counts, len(split_words(text)) - sum(top_counts)
                histograms.setdefault(lang, {})[doc_id] = (
                    count_char_classes(text),
                    word_hist,
                )
    frequencies = {
        lang: [
            [np.divide(bins, sum(bins)) for bins in hists]
            for hists in zip(*set(by_doc.values()))
        ]
        for lang, by_doc in histograms.items()
    }
    pooled = np.mean(
        [freq for char_freqs, _ in frequencies.values() for freq in char_freqs], axis=0
    )
    for lang, (char_freqs, word_freqs) in frequencies.items():
        prior = pooled.copy()
        letter_totals = np.sum(char_freqs, axis=0)[[0, 4]]
        prior[[0, 4]] = pooled[[0, 4]].sum() * letter_totals / letter_totals.sum()
        baselines = np.mean([*char_freqs, *[prior] * 10], axis=0), np.mean(
            word_freqs, axis=0
        )
        for doc_id, doc_hists in histograms[lang].items():
            char_dist, word_dist = map(distance, doc_hists, baselines)
            yield doc_id, (char_dist <= 0.3 and word_dist <= 0.35, char_dist, word_dist)


def test_rules_apply_to_rare_languages(spark, small_tables):
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in rows]
    # Derive a synthetic caseless language and its low-quality documents from the fixture texts.
    prose = [rows[i][1] for i, result in sorted(reference_verdicts(rows)) if result[0]][
        :4
    ]
    caseless = {ord("a") + i: 0x05D0 + i for i in range(26)}
    rows += [
        (1000 + i, text.lower().translate(caseless), "rare")
        for i, text in enumerate(prose)
    ]
    rows += [(1004, prose[0].upper(), "rare"), (1005, f"{prose[1].upper()} é", "alone")]
    result_df = apply_quality_rules(
        spark.createDataFrame(rows, ["doc_id", "text", "lang"])
    )
    actual = {
        row.doc_id: row[-3:] for row in result_df.filter("NOT base_failed").collect()
    }
    assert actual == {
        i: pytest.approx(result, abs=3e-3) for i, result in reference_verdicts(rows)
    }
    assert [actual[doc_id][0] for doc_id in range(1000, 1006)] == [True] * 4 + [
        False
    ] * 2


def test_drops_low_quality_and_keeps_high_quality_documents(spark, medium_tables):
    result_df = queries.quality_rules(spark, medium_tables).filter("n_words >= 50")
    labeled_df = result_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.02


def test_empty_corpus_and_no_python_udfs(spark, capsys):
    assert apply_quality_rules(create_corpus(spark, [])).isEmpty()
    assert_no_python_udfs(
        with_text_statistics(spark.range(1).selectExpr("'a' text")), capsys
    )
