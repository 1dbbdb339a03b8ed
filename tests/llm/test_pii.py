"""Tests for PII detection and redaction. All names, numbers and addresses here are synthetic."""

import itertools
import random
import re

import numpy as np
import pytest

from lakegauge.llm import queries
from lakegauge.llm.pii import find_personal_data, redact_personal_data
from lakegauge.llm.weak_supervision import estimate_reliabilities, fit_classifier
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_corpus,
    sha256,
)


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    doubled = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(digits(text)[::-1])
    )
    return 12 <= len(digits(text)) <= 19 and sum(digits(doubled)) % 10 == 0


def is_address(text):
    return all(float(octet) <= 255 for octet in text.split("."))


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    ("card", "[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_valid_pattern_matches_are_always_reported(spark):
    rng = random.Random(9)
    fragments = "a@b.c|_|@|.|.1|0255|256|1.2.3|+4|0000|4111 |-| |(|é𠮷".split("|")
    rows = [
        (i, "".join(rng.choices(fragments, k=60))) for i in range(500)
    ] + EDGE_CASE_ROWS
    rows += [
        (950, "1 " * 30_000),
        (951, "é 1.2.3.4 " * 3000),
        (952, "a@b" + ".c" * 30_000),
    ]
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert len({span[0] for _, spans in expected for span in spans}) == len(
        REFERENCE_PATTERNS
    )
    certain_expr = (
        "transform(filter(spans, s -> s.certain), s -> struct(s.kind, s.start, s.end))"
    )
    spans_df = find_personal_data(create_corpus(spark, rows))
    assert_same_rows(spans_df.selectExpr("doc_id", certain_expr), expected)


def test_redacts_spans_accepted_by_weakly_supervised_classifier(spark, capsys):
    cases = {
        "Dear Maria Lopez, é SSN 123-45-6789.": "Dear #, é SSN #.",
        "Pay to DE89 3704 0044 0532 0130 00, not DE89 3704 0044 0532 0130 01": (
            "Pay to #, not DE89 3704 0044 0532 0130 01"
        ),
        "Born 1980-02-03; we will all meet on 2020-01-02": "Born #; we will all meet on 2020-01-02",
        "Ask Dr. Zorb Quux, (415) 555-0132, jo [at] example [dot] org": "Ask Dr. #, #, #",
        "He lives at 12 Oak Street, +1 (415) 555-0132": "He lives at #, #",
        "Apache License 300.1.2.3, 4111111111111112": "Apache License 300.1.2.3, 4111111111111112",
        "": "",
        None: None,
    }
    docs = create_corpus(spark, enumerate(cases))
    redacted_df = redact_personal_data(docs, "#")
    assert redacted_df.columns == docs.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))
    assert_no_python_udfs(redacted_df, capsys)


def test_precision_and_recall_per_pii_kind(spark):
    annotated = [
        "⟦person:Tunde Okafor⟧ said that ⟦person:Kevin Walsh⟧ had left. Visit San Francisco!",
        "Thanks to Customer Service in Santa Barbara and our colleague ⟦person:Ilse Brandvold⟧.",
        "Ask ⟦person:Wanjiru Patel⟧ about the Annual Report. New York Times readers disagree.",
        "⟦person:Orsolya Fekete⟧, who was born on ⟦birth_date:03.02.1980⟧, started on 01.09.2004.",
        "Regards,\n⟦person:Yuki Arakawa⟧\nHuman Resources, ⟦street_address:48 Mill Lane⟧",
        "Call ⟦national_phone:(212) 555-0187⟧ or ⟦national_phone:646-555-0113⟧.",
        "Order 112-555-0113.",
        "SSN ⟦social_security:219-09-9999⟧, not 000-12-3456; see 10 Best Recipes for more.",
        "Write to ⟦spelled_email:kim(at)example(dot)org⟧.",
        "Pay ⟦iban:GB82 WEST 1234 5698 7654 32⟧.",
    ]
    expected = {
        span for text in annotated for span in re.findall(r"⟦(\w+):(.*?)⟧", text)
    }
    texts = [re.sub(r"⟦\w+:|⟧", "", text) for text in annotated]
    rows = find_personal_data(create_corpus(spark, enumerate(texts))).collect()
    actual = {
        (s.kind, texts[row.doc_id][s.start : s.end]) for row in rows for s in row.spans
    }
    for kind in {kind for kind, _ in expected | actual}:
        counts = [
            sum(s[0] == kind for s in spans)
            for spans in (actual & expected, actual, expected)
        ]
        assert counts[0] >= 0.9 * max(counts), actual ^ expected


def test_estimates_positive_rate_when_all_labelers_abstain():
    votes = np.array(list(itertools.product([0, 1], repeat=2)))
    counts = np.array([25_000 + 75_000, 25_000, 25_000, 25_000])
    _, posteriors = estimate_reliabilities(
        votes, np.zeros(4, bool), counts, np.full(2, 0.9)
    )
    assert posteriors[0] == pytest.approx(0.25, abs=0.01)


def test_recovers_reliabilities_from_labeler_agreement():
    truth = np.array([0.95, 0.8, 0.65])
    votes = np.array(list(itertools.product([-1, 1], repeat=3)))
    counts = 1e6 * sum(
        np.where(votes == label, truth, 1 - truth).prod(axis=1) for label in (-1, 1)
    )
    estimated, posteriors = estimate_reliabilities(
        votes, np.zeros(8, bool), counts, np.full(3, 0.7)
    )
    assert estimated == pytest.approx(truth, abs=0.02)
    vote_weights, _ = fit_classifier(votes, np.ones((8, 1)), posteriors, counts)
    assert vote_weights[0, 2] > vote_weights[1, 2] + vote_weights[2, 2] > 0


def test_empty_corpus(spark):
    assert find_personal_data(create_corpus(spark, [])).isEmpty()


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
    assert_same_rows(queries.personal_data(spark, small_tables), expected)
