"""Test the filter audit against a reference that applies the filters in every order."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakegauge.llm import queries
from lakegauge.llm.filter_audit import audit_filters, find_filter_failures
from lakegauge.llm.sql import get_report_sql
from tests.helpers import assert_matches_duckdb, assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_corpus,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    same_text_ids = [
        row_id
        for row_id, row_text, _ in rows
        if (row_text or "") == text and row_id is not None
    ]
    filter_results = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {filter_id for filter_id, failed in filter_results.items() if failed}


def brute_force(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    results = [
        (doc_id, failed_filters(doc_id, text, rows), lang or "")
        for doc_id, text, lang in rows
    ]
    for group in {lang for _, _, lang in results}:
        group_docs = [
            (doc_id, failed) for doc_id, failed, lang in results if lang == group
        ]
        steps, shapley = [], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                redundant = sum(filter_id in failed for _, failed in group_docs) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in group_docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[filter_id] += len(removed)
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in steps)


def test_filter_combinations_and_edge_cases_match_reference(spark):
    rng, texts = random.Random(13), []
    for size, distinct, letter, symbol in itertools.product(
        [99, 100], [79, 80], "wW", ["", "|"]
    ):
        texts += [
            "\x0b".join(f"{letter}{i % distinct}" for i in range(size)) + symbol
        ] * 3
    texts += ["Aéééééééé🙂", "Aééééééé🙂", "ÉÉÉ", "A text without an id"]
    rows = [*zip(rng.sample(range(-50, 50), len(texts)), texts), *EDGE_CASE_ROWS]
    rows = [(*row, rng.choice(["en", "de", "", None])) for row in rows]
    label_values = [0, 1, None]
    labels = [
        (rng.choice(rows)[0], rng.choice(label_values), rng.choice(label_values))
        for _ in range(90)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumns(
        dict.fromkeys(["part", "bits", "hash", "rows", "toxic"], F.lit("x"))
    )
    audit_df = audit_filters(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_same_rows(audit_df, list(brute_force(rows, labels)))


def test_handles_hash_collisions_and_large_duplicate_group(spark, capsys):
    rows = [
        (doc_id, "crowd" if doc_id % 3 else f"text {doc_id % 1200}")
        for doc_id in range(3600)
    ]
    failures_df = find_filter_failures(
        create_corpus(spark, rows), {}, text_hash=lambda text: F.length(text) % 2
    )
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    expected = [(doc_id, int(min_id_by_text[text] < doc_id)) for doc_id, text in rows]
    assert_same_rows(failures_df.select("doc_id", "bits"), expected)
    assert_no_python_udfs(failures_df, capsys)


def test_custom_rules_and_grouping_column(spark):
    docs = create_corpus(spark, [(1, "a b"), (2, "a b"), (3, "c")]).withColumn(
        "site", F.lit(7)
    )
    rules = {"L": lambda text, words: F.size(words) > 1}
    audit_df = audit_filters(
        docs, spark.createDataFrame([], LABELS_SCHEMA), rules, part="site"
    )
    assert_same_rows(
        audit_df.select("part", "filter_order", "step", "removed", "shapley"),
        [
            ("7", "LE", 1, 2, 3),
            ("7", "LE", 2, 0, 1),
            ("7", "EL", 1, 1, 1),
            ("7", "EL", 2, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="single letters"):
        find_filter_failures(docs, {"E": rules["L"]})


def test_empty_corpus(spark):
    assert audit_filters(
        create_corpus(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    ).isEmpty()


def test_report_matches_duckdb(spark, medium_tables):
    report_df = queries.filter_audit(spark, medium_tables)
    assert_matches_duckdb(report_df, get_report_sql("filter_audit"), medium_tables)
