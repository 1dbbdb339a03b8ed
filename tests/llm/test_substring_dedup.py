"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegauge.llm import queries, substring_dedup
from lakegauge.llm.recompression import compute_anchors, signatures
from lakegauge.llm.sql import get_report_sql
from lakegauge.llm.substring_dedup import remove_duplicate_substrings
from lakegauge.llm.word_names import mix64
from tests.helpers import assert_matches_duckdb, assert_same_rows
from tests.llm.helpers import LONG_TEXT, EDGE_CASE_ROWS, create_corpus, split_words

SYMBOLS = st.lists(st.integers(0, 3), max_size=20)


def brute_force(rows, window):
    def get_ngrams(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else []
        return [(i, tuple(words[i : i + window])) for i in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in get_ngrams(doc_id, split_words(text)):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        dup_starts = [
            i for i, ngram in get_ngrams(doc_id, words) if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in dup_starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@given(SYMBOLS, SYMBOLS.filter(len), SYMBOLS)
def test_anchor_depends_only_on_window_contents(prefix, passage, suffix):
    def get_anchor(symbols, start):
        return compute_anchors(
            np.array(symbols, np.uint64) + 2**40, np.array([start]), len(passage)
        )

    assert get_anchor(prefix + passage + suffix, len(prefix)) == get_anchor(passage, 0)


@pytest.mark.parametrize("window", [1, 2, 13, 50])
def test_signatures_distinguish_windows_including_run_lengths(window):
    rng = np.random.default_rng(window)
    patterns = (rng.integers(0, 3, rng.integers(1, 4)) for _ in range(900))
    periodic_runs = [np.tile(pattern, rng.integers(30)) for pattern in patterns]
    text = np.concatenate([*periodic_runs, rng.integers(0, 2, 20_000)]).astype(
        np.uint64
    )
    starts = np.flatnonzero(rng.random(len(text) - window + 1) < 0.9)
    sigs = list(map(tuple, signatures(mix64(text + 1), starts, window).tolist()))
    ngrams = [text[start : start + window].tobytes() for start in starts]
    assert (
        len(set(sigs)) == len(set(ngrams)) == len(set(zip(sigs, ngrams, strict=True)))
    )


def test_shared_boilerplate_causes_no_shard_skew(spark, monkeypatch):
    boilerplate = " ".join(f"clause{i}" for i in range(13))
    bodies = (
        " ".join(f"{i // 2}w{position}" for position in range(20)) for i in range(4000)
    )
    docs = create_corpus(
        spark, [(i, f"{boilerplate} {text}") for i, text in enumerate(bodies)]
    )
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2**15)
    blocks, routing = substring_dedup.partition_into_blocks(docs.repartition(200))
    cells = substring_dedup.build_window_signatures(blocks, routing, 13)
    sizes = [
        size
        for _, size in cells.groupBy("shard").agg(F.sum(F.length("entries"))).collect()
    ]
    assert len(sizes) > 10 and max(sizes) < 1.2 * min(sizes)
    removal_counts_df = remove_duplicate_substrings(docs).groupBy("n_removed").count()
    assert_same_rows(removal_counts_df, [(0, 1), (13, 1999), (33, 2000)])


@pytest.mark.parametrize("window", [13, 3])
def test_matches_brute_force_on_spliced_repetitive_and_edge_case_texts(spark, window):
    rng, texts = random.Random(window), [[]]
    for _ in range(150):
        vocab_size = rng.choice([1, 2, 3, 1000])
        words = [str(rng.randrange(vocab_size)) for _ in range(rng.randrange(40))]
        start = rng.randrange(20)
        words[start:start] = rng.choice(texts)[
            start : start + rng.randint(window - 2, window + 9)
        ]
        texts.append(words)
    rows = [
        *zip(rng.sample(range(-75, 76), 151), map(" ".join, texts)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(950, LONG_TEXT[1000:]), (950, LONG_TEXT[:500]), (None, LONG_TEXT[:500])]
    deduped_rows = remove_duplicate_substrings(
        create_corpus(spark, rows), window
    ).collect()
    actual = [(*row[:3], split_words(row.text)) for row in deduped_rows]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_corpus(spark, [(1, "a b c"), (2, " é\n\na  b\tc d\n"), (3, "a b c ")])
    assert_same_rows(
        remove_duplicate_substrings(docs, 3),
        [(1, 3, 0, "a b c"), (2, 5, 3, " é\n\nd\n"), (3, 3, 3, "")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_corpus_or_null_text(spark, rows):
    assert_same_rows(
        remove_duplicate_substrings(create_corpus(spark, rows)),
        [(1, 0, 0, "")][: len(rows)],
    )


def test_report_matches_reference_sql(spark, medium_tables):
    report_df = queries.substring_dedup(spark, medium_tables)
    assert_matches_duckdb(report_df, get_report_sql("substring_dedup"), medium_tables)
