"""Tests for secret scanning and its CRF tagger. All keys and passwords here are fake."""

import importlib
import inspect
import itertools
import random
import re

import numpy as np
import pytest

from lakegauge.llm import crf, queries, secret_scan
from lakegauge.llm.secret_examples import generate_synthetic_examples
from lakegauge.llm.secret_scan import find_secrets, redact_secrets, train_tagger
from tests.helpers import assert_same_rows
from tests.llm.helpers import EDGE_CASE_ROWS, create_corpus, sha256

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, small_texts):
    return train_tagger(create_corpus(spark, [*small_texts.items(), *EDGE_CASE_ROWS]))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal([2, 0, 0], 3, (9, 3))
    transitions = rng.normal(0, 1, (3, 3))
    is_first = np.isin(np.arange(9), [0, 1, 7])
    best_path = crf.LinearChainCRF(None, None, transitions).viterbi(emissions, is_first)
    marginals, _ = crf.compute_marginals(emissions, transitions, is_first)
    for tokens in np.split(np.arange(9), [1, 7]):
        paths = np.array(list(itertools.product(range(3), repeat=len(tokens))))
        padded = np.pad(paths, [(0, 0), (1, 1)])
        scores = emissions[tokens, paths].sum(1) + transitions[
            padded[:, :-1], padded[:, 1:]
        ].sum(1)
        assert best_path[tokens].tolist() == paths[scores.argmax()].tolist()
        expected = np.average(np.eye(3)[paths], axis=0, weights=np.exp(scores))
        assert marginals[tokens] == pytest.approx(expected)


def test_pattern_matches_are_always_reported(spark, tagger):
    rng = random.Random(8)
    fragments = (
        'Token|API_KEY|ſecret|=| : |"| |é𠮷|AKIA|A1B2C3D4|0a1b2c3d4e5f|\n'.split("|")
    )
    rows = [
        (i, "".join(rng.choices(fragments, k=40))) for i in range(300)
    ] + EDGE_CASE_ROWS
    spans_df = find_secrets(create_corpus(spark, rows), tagger)
    matches_df = spans_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'tagged')"
    )
    assert_same_rows(
        matches_df, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_redacts_secrets_not_matched_by_patterns(spark, tagger):
    cases = {
        "é key ghp_a8Fk29dLq0ZxP4mN7vB1cR6tY3uW5eH9jS2o here": "é key [SECRET] here",
        "pwd: Tr0ub4dor3\nuser = john_smith": "pwd: [SECRET]\nuser = john_smith",
        "mysql://root:s3cr3tPw9@db.example.com/x": "mysql://root:[SECRET]@db.example.com/x",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "The password is required, see x86_64.": "The password is required, see x86_64.",
        "": "",
        None: None,
    }
    docs = create_corpus(spark, enumerate(cases))
    redacted_df = redact_secrets(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(
        ["these plain words were never seen in training"], 600, seed=1
    )
    spans_df = find_secrets(
        create_corpus(spark, enumerate(text for text, _ in examples)), tagger
    )
    actual = {
        (row.doc_id, *span[1:]) for row in spans_df.collect() for span in row.spans
    }
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_low_false_positive_rate_on_source_code(spark, tagger):
    modules = "ipaddress platform ssl tarfile typing uuid zipfile".split()
    sources = [inspect.getsource(importlib.import_module(name)) for name in modules]
    spans_df = find_secrets(
        create_corpus(spark, enumerate(sources)), tagger
    ).selectExpr("inline(spans)")
    assert (
        spans_df.filter("kind = 'tagged'").count()
        < sum(text.count("\n") for text in sources) / 2000
    )


def test_training_samples_long_lines_and_mines_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "fit_tagger", lambda snippets, labeled: snippets)
    line = " ".join(f"word{i}" for i in range(500))
    assert set(
        " ".join(train_tagger(create_corpus(spark, [(1, line)]))).split()
    ) == set(line.split())

    snippets = [
        "an IPv4Network",
        "IPv4Network(x)",
        "= IPv4Network",
        *["pw Hunter22"] * 5,
        "Intel64",
    ]
    negatives_df = secret_scan.hard_negatives(
        spark.createDataFrame(zip(snippets), "piece string")
    )
    assert_same_rows(negatives_df, [("IPv4Network", "= IPv4Network")])


def test_empty_corpus(spark):
    assert find_secrets(
        create_corpus(spark, []), train_tagger(create_corpus(spark, []))
    ).isEmpty()


def test_report_has_no_false_positives_on_prose(spark, small_tables, small_texts):
    def build_expected_row(text):
        spans = find_reference_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        )
        return *counts, sha256(serialized), serialized

    expected = [
        (doc_id, *build_expected_row(text)) for doc_id, text in small_texts.items()
    ]
    assert_same_rows(queries.secret_scan(spark, small_tables), expected)


def test_report_assignment_span_starts_at_keyword(spark, tagger, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "train_tagger", lambda docs: tagger)
    cases = {
        f'𠮷 Token = "{"0a" * 12}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"api_key:AKIA{'B7' * 8}": (1, 1, 0, "assign:0:28,access:8:28"),
        "password = short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    create_corpus(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (i, *counts, sha256(spans)) for i, (*counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(queries.secret_scan(spark, str(tmp_path)).drop("spans"), expected)
