"""Error bound and quality threshold checks for queries without a single exact result."""

import bisect
import math

import numpy as np

from tests.brute_force import text
from tests.brute_force.data import group_by
from tests.brute_force.landed import (
    counted,
    get_finite_numbers,
    overlap_matches,
    iter_column_pairs,
)
from tests.brute_force.text import present


def index_by_key(rows, width):
    rows_by_key = {tuple(row[:width]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def mostly(outcomes, min_pass_rate):
    return sum(outcomes) >= min_pass_rate * len(outcomes)


def jaccard_similarity(first, second):
    overlap = len(first & second)
    return overlap / (len(first) + len(second) - overlap) if overlap else 0.0


def approx_distinct_counts(data, rows):
    actual = index_by_key(rows, 3)
    within_tolerance = []
    assert actual.keys() == data.columns.keys()
    for column, row in actual.items():
        counts = counted(data.columns[column])
        error = abs(row.distinct_estimate - len(counts))
        assert (
            row.present_rows
            == counts.total()
            >= row.distinct_estimate
            >= min(len(counts), 1)
        )
        assert error <= max(0.15 * len(counts), 3)
        within_tolerance.append(error <= max(0.05 * len(counts), 2))
    assert mostly(within_tolerance, 0.99)


def approx_overlap(data, rows):
    actual = index_by_key(rows, 5)
    within_tolerance = []
    for pair_key, left_counts, right_counts in iter_column_pairs(data.tables):
        row = actual.pop(pair_key)
        expected = jaccard_similarity(left_counts.keys(), right_counts.keys())
        assert (row.n1, row.n2) == (left_counts.total(), right_counts.total())
        assert 0 <= row.jaccard_estimate <= 1
        assert abs(row.jaccard_estimate - expected) <= (0.15 if expected else 0.02)
        within_tolerance += (
            [abs(row.jaccard_estimate - expected) <= 0.05] if expected else []
        )
    assert not actual and mostly(within_tolerance, 0.95)


def approx_similar_columns(data, rows):
    counts_by_column = {
        column: counted(values) for column, values in data.columns.items()
    }
    eligible = {
        c: set(counts)
        for c, counts in counts_by_column.items()
        if len(counts) >= max(20, counts.total() / 2)
    }
    actual = index_by_key(rows, 3)
    for column, row in actual.items():
        match = (row.match_schema, row.match_table, row.match_column)
        expected = jaccard_similarity(eligible[column], eligible[match])
        assert match[:2] != column[:2] and row.distinct_values == len(eligible[column])
        assert expected >= 0.6 and abs(row.jaccard_estimate - expected) <= 0.15
    recall_hits = [
        column in actual
        for column, values in eligible.items()
        if any(
            c[:2] != column[:2] and jaccard_similarity(values, other) >= 0.8
            for c, other in eligible.items()
        )
    ]
    assert mostly(recall_hits, 0.95)


def approx_quantiles(data, rows):
    actual = index_by_key(rows, 4)
    for column, finite_values, _ in get_finite_numbers(data):
        quantile_rows = [
            actual.pop((*column, pct)) for pct in (1, 5, 25, 50, 75, 95, 99)
        ]
        estimates = [row.quantile_estimate for row in quantile_rows]
        assert estimates == sorted(estimates)
        for row in quantile_rows:
            min_rank = bisect.bisect_left(finite_values, row.quantile_estimate) + 1
            max_rank = bisect.bisect_right(finite_values, row.quantile_estimate)
            rank = math.ceil(len(finite_values) * row.pct / 100)
            tolerance = math.ceil(len(finite_values) / 100)
            assert row.finite_rows == len(finite_values) and min_rank <= max_rank
            assert min_rank - tolerance <= rank <= max_rank + tolerance
    assert not actual


def approx_frequent_values(data, rows):
    actual = index_by_key(rows, 4)
    for column, values in data.columns.items():
        total = len(present(values))
        for value, count in counted(values).items():
            if row := actual.pop((*column, value), None):
                assert row.present_rows == total and 25 * count >= total
                assert 100 * abs(row.count_estimate - count) <= total
            else:
                assert 20 * count < total
    assert not actual


def sampled_profile(data, rows):
    actual = index_by_key(rows, 3)
    within_tolerance = []
    assert actual.keys() == {
        column for column, values in data.columns.items() if values
    }
    for column, row in actual.items():
        values = data.columns[column]
        numeric_count = sum(map(text.is_number, present(values)))
        error = max(
            abs(row.null_share - values.count(None) / len(values)),
            abs(row.number_share - numeric_count / len(values)),
        )
        assert (row.record_count, row.sample_rows) == (
            len(values),
            min(len(values), 1000),
        )
        assert error <= (0.1 if len(values) > 1000 else 0)
        within_tolerance += [error <= 0.05] if len(values) > 1000 else []
    assert mostly(within_tolerance, 0.95)


def held_out(actual, reviews, keys, label_col):
    """Validate each row's train/test split and reviewed label, and return the test rows."""
    labeled_reviews = sorted(
        (r for r in reviews if getattr(r, label_col) is not None),
        key=lambda r: r.review_id,
    )
    latest_reviews = {
        tuple(getattr(review, key) for key in keys): review
        for review in labeled_reviews
    }
    for key, row in actual.items():
        expected = "unlabelled", None
        if review := latest_reviews.get(key):
            expected = "train" if review.review_id % 5 else "test", getattr(
                review, label_col
            )
        assert row[len(keys) : len(keys) + 2] == expected
    return [row for row in actual.values() if row.split_name == "test"]


def pii_classifier(data, rows):
    actual = index_by_key(rows, 3)
    assert actual.keys() == data.columns.keys()
    keys = ("schema_name", "table_name", "column_name")
    test_rows = held_out(actual, data.rows("column_reviews"), keys, "pii_label")
    train_labels = {
        row.reviewed_label for row in rows if row.split_name == "train"
    } or {"None"}
    assert all(
        row.predicted_label in train_labels and 0 <= row.confidence <= 1 for row in rows
    )
    non_pii_correct, pii_correct = (
        [
            r.predicted_label == r.reviewed_label
            for r in test_rows
            if (r[4] == "None") == is_non_pii
        ]
        for is_non_pii in (True, False)
    )
    if min(len(non_pii_correct), len(pii_correct)) >= 5:
        assert sum(non_pii_correct) + sum(pii_correct) > len(non_pii_correct)
    if min(len(non_pii_correct), len(pii_correct)) >= 50:
        assert mostly(non_pii_correct, 0.9) and mostly(pii_correct, 0.7)
    return non_pii_correct, pii_correct


def link_classifier(data, rows):
    actual = index_by_key(rows, 5)
    assert actual.keys() == {
        (schema, *column_pair)
        for schema, t1, t2, c1, c2, *_ in overlap_matches(data)
        for column_pair in ((t1, c1, t2, c2), (t2, c2, t1, c1))
    }
    assert all(0 <= row.link_score <= 1 for row in rows)
    keys = (
        "schema_name",
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
    )
    test_rows = held_out(actual, data.rows("link_reviews"), keys, "is_link")
    positive_scores, negative_scores = (
        [r.link_score for r in test_rows if r.reviewed_link is label]
        for label in (True, False)
    )
    auc_terms = [
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ]
    if min(len(positive_scores), len(negative_scores)) >= 5:
        assert sum(auc_terms) > len(auc_terms) / 2
    if min(len(positive_scores), len(negative_scores)) >= 50:
        assert mostly(auc_terms, 0.85)
    return sum(auc_terms) / len(auc_terms) if auc_terms else None


def column_clusters(data, rows):
    actual = index_by_key(rows, 3)
    assert actual.keys() == {
        column for column, values in data.columns.items() if present(values)
    }
    for column, row in actual.items():
        values, non_null = data.columns[column], present(data.columns[column])
        counts = (
            len(set(non_null)),
            sum(map(text.is_number, non_null)),
            sum(map(str.isalpha, non_null)),
        )
        scaled_length = min(sum(map(len, non_null)) / len(non_null) / 40, 1)
        expected = [
            values.count(None) / len(values),
            *(n / len(non_null) for n in counts),
            scaled_length,
        ]
        assert np.allclose(row[3:8], expected, rtol=1e-12) and 0 <= row.cluster_id < 8
    assert len({row[3:9] for row in rows}) == len({row[3:8] for row in rows})

    def sum_squared_errors(members):
        points = np.array([row[3:8] for row in members])
        return ((points - points.mean(axis=0)) ** 2).sum() if members else 0.0

    within_cluster_sse = sum(
        map(sum_squared_errors, group_by(rows, lambda row: row.cluster_id).values())
    )
    assert within_cluster_sse <= 0.25 * sum_squared_errors(rows)
    return within_cluster_sse / sum_squared_errors(rows) if within_cluster_sse else 0.0
