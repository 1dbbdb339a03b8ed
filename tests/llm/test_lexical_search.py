"""Test ranked search against a reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakegauge.llm import queries
from lakegauge.llm.corpus import materialize
from lakegauge.llm.k2_treap import MAX_COLUMNS, MAX_VALUE, TopKSearch, Treap
from lakegauge.llm.lexical_search import build_index, search
from lakegauge.llm.sql import get_report_sql
from tests.helpers import assert_matches_duckdb, assert_same_rows
from tests.llm.helpers import LONG_TEXT, EDGE_CASE_ROWS, create_corpus

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def brute_force(rows, items, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)]
    num_docs = len(docs)
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    for item_id in {item_id for item_id, _ in items}:
        query_tf = sum(
            (count_terms(text) for row_id, text in set(items) if row_id == item_id),
            Counter(),
        )
        scored = []
        for doc_id, tf in docs:
            length_norm = 75 + 25 * tf.total() * num_docs // total_terms
            score = 0
            for term in query_tf.keys() & tf.keys():
                idf = math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
                )
                score += (
                    query_tf[term]
                    * idf
                    * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
                )
            scored += [(-score, doc_id is None, doc_id)] if score else []
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize(
    "shape", [(1, 1), (1, 40), (40, 1), (30, 300), (5, MAX_COLUMNS)]
)
@pytest.mark.parametrize("spacing, greatest", [(1, 2), (7, MAX_VALUE), (5000, 50)])
def test_top_k_search_returns_exact_top_scores(shape, spacing, greatest):
    rng, k = np.random.default_rng(11), 3
    grid = rng.integers(1, greatest + 1, shape) * (
        rng.random(shape) < rng.random((shape[0], 1))
    )
    grid[0, 0] = greatest
    rows, columns = np.nonzero(grid)
    treap = Treap.of_points(rows * spacing, columns, grid[rows, columns])
    assert len(treap.drops) == len(rows) and treap.drops.min() >= 0

    weights = rng.integers(0, 9, (20, shape[0])) * (rng.random((20, shape[0])) < 0.6)
    scores = weights @ grid
    prior_scores = (
        scores.max(axis=1, keepdims=True) * rng.random((20, k)) * 1.2
    ).astype(np.int64)
    thresholds = np.maximum(np.sort(np.hstack([scores, prior_scores]))[:, [-k]], 1)
    query_ids, term_ids = np.nonzero(weights)
    actual = TopKSearch(treap, shape[1], prior_scores).run(
        query_ids, term_ids * spacing, weights[query_ids, term_ids]
    )
    assert np.array_equal(
        actual, [*np.nonzero(scores >= thresholds), scores[scores >= thresholds]]
    )


def test_top_k_search_prunes_low_scoring_ranges(monkeypatch):
    def children_spy(self, nodes, quadrant):
        visits.append(len(nodes))
        return original_children(self, nodes, quadrant)

    visits = []
    original_children = Treap.children
    columns = np.arange(MAX_COLUMNS)
    monkeypatch.setattr(Treap, "children", children_spy)
    treap = Treap.of_points(
        0 * columns, columns, np.random.default_rng(1).permutation(columns)
    )
    top_k_search = TopKSearch(treap, MAX_COLUMNS, np.zeros((1, 5), np.int64))
    *_, scores = top_k_search.run(np.array([0]), np.array([0]), np.array([1]))
    assert sorted(scores) == columns[-5:].tolist() and sum(visits) < MAX_COLUMNS / 4


def test_handles_segments_query_blocks_ties_and_edge_cases(spark):
    def random_text(length):
        return "".join(rng.choice(words) + rng.choice(" _,\n-") for _ in range(length))

    rng = random.Random(11)
    words = [*"aAbBcÉé7", *(f"w{i}" for i in range(60)), "x\xa0y"]
    rows = [
        (i, "the " + random_text(rng.randrange(40)))
        for i in rng.sample(range(-200, 200), 300)
    ]
    rows += [
        *((i, "the same copy") for i in range(20_000, 11_000, -1)),
        *EDGE_CASE_ROWS,
    ]
    items = [(i, random_text(rng.randrange(9))) for i in range(80)]
    items += [
        (90, "SAME"),
        (90, "SAME"),
        (91, "twice"),
        (91, "İstanbul"),
        (92, "unheard"),
    ]
    items += [(93, None), (None, "without an id"), (94, "the"), (95, LONG_TEXT)]
    index = materialize(
        build_index(create_corpus(spark, rows), segment_bytes=20_000), "index"
    )
    items_df = spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr(
        "*", "0 AS term", "0 AS query"
    )
    assert_same_rows(
        search(index, items_df, k=7, block_bytes=600), list(brute_force(rows, items, 7))
    )


def test_index_splits_segments_at_max_columns(spark):
    index = build_index(
        create_corpus(spark, [(i, "a") for i in range(MAX_COLUMNS + 5)]).coalesce(1)
    )
    assert [len(segment.doc_ids) for segment in index.collect()] == [MAX_COLUMNS, 5]


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a"), (2, None)], [])])
def test_empty_corpus_or_queries(spark, rows, items):
    assert search(
        build_index(create_corpus(spark, rows)),
        spark.createDataFrame(items, ITEMS_SCHEMA),
    ).isEmpty()


def test_report_matches_duckdb(spark, medium_tables):
    report_df = queries.lexical_search(spark, medium_tables)
    assert_matches_duckdb(report_df, get_report_sql("lexical_search"), medium_tables)
