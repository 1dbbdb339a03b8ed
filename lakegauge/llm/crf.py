"""A linear-chain conditional random field (CRF) for BIO span tagging.

Sequences are concatenated into one flat token array and processed together, one time step at a
time. Each sequence is implicitly padded with an `OUTSIDE` token at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FEATURE_BITS = 20

_EPOCHS = 50
_LEARNING_RATE = 0.3
_MOMENTUM, _MEMORY = 0.8, 0.9
_L2_PENALTY = 0.3
# Rarer features would only overfit, at the expense of features that generalize.
_MIN_FEATURE_COUNT = 4


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted CRF: per-tag `weights` for the known `features`, and tag transition scores."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag, given one array over all tokens per feature."""
        feature_to_row = np.zeros(2**FEATURE_BITS, np.int32)
        feature_to_row[self.features] = np.arange(1, len(self.features) + 1)
        weight_table = np.vstack([np.zeros(len(TAGS)), self.weights]).astype(np.float32)
        return sum(
            weight_table.take(feature_to_row[feature], axis=0) for feature in features
        )

    def viterbi(self, emissions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Decode the most likely tags for each sequence; `is_first` marks sequence starts.

        If `OUTSIDE` leads at a token by more than any two transitions can offset, the best path
        must use it. Sequences are split at those tokens, and only the segments between are decoded.
        """
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None, :, :]
        bounds = emissions + (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(
            axis=(0, 2)
        )
        is_ambiguous = (
            np.maximum(bounds[:, BEGIN], bounds[:, INSIDE]) >= bounds[:, OUTSIDE]
        )
        tokens = np.flatnonzero(is_ambiguous)
        is_segment_start = is_first[tokens] | (np.diff(tokens, prepend=-2) > 1)

        scores = _add_boundary_scores(emissions[tokens], is_segment_start, transitions)
        backpointers = np.zeros(scores.shape, np.int8)
        steps = _indices_by_time_step(is_segment_start)
        for idx in steps:
            candidate_scores = scores[idx - 1][:, :, None] + transitions
            backpointers[idx] = candidate_scores.argmax(axis=1)
            scores[idx] += candidate_scores.max(axis=1)
        path = scores.argmax(axis=1)
        for idx in reversed(steps):
            path[idx - 1] = backpointers[idx, path[idx]]
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[tokens] = path
        return tags


def fit_crf(
    features: Iterable[np.ndarray], tags: np.ndarray, is_first: np.ndarray
) -> LinearChainCRF:
    """Fit a CRF with Adam, maximizing the L2-regularized conditional likelihood of `tags`."""
    features = np.stack(list(features))
    is_known = np.bincount(features.ravel()) >= _MIN_FEATURE_COUNT
    known_features = np.flatnonzero(is_known)
    rows = (np.cumsum(is_known) * is_known)[features]
    one_hot = np.eye(len(TAGS))[tags]
    non_first = np.flatnonzero(~is_first)
    observed_counts = one_hot[non_first - 1].T @ one_hot[
        non_first
    ] + _count_boundary_transitions(one_hot, is_first)

    parameters = np.zeros((1 + len(known_features) + len(TAGS), len(TAGS)))
    weights, transitions = np.split(parameters, [1 + len(known_features)])
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for epoch in range(1, _EPOCHS + 1):
        emissions = sum(weights.take(row, axis=0) for row in rows)
        marginals, expected_counts = compute_marginals(emissions, transitions, is_first)
        errors = np.ascontiguousarray((marginals - one_hot).T)
        tag_grads = [
            sum(np.bincount(row, error, len(weights)) for row in rows)
            for error in errors
        ]
        weight_grad = np.column_stack(tag_grads)
        weight_grad[0] = 0
        gradient = (
            np.vstack([weight_grad, expected_counts - observed_counts])
            + _L2_PENALTY * parameters
        )
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _MEMORY) * (gradient**2 - moment2)
        update = (
            moment1
            / (1 - _MOMENTUM**epoch)
            / (np.sqrt(moment2 / (1 - _MEMORY**epoch)) + 1)
        )
        parameters -= _LEARNING_RATE * update
    return LinearChainCRF(known_features, weights[1:], transitions)


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get per-token tag marginals and total expected transition counts."""
    scores = _add_boundary_scores(emissions, is_first, transitions)
    unary = np.exp(scores - scores.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    forward = unary.copy()
    backward = np.ones_like(unary)
    steps = _indices_by_time_step(is_first)
    for idx in steps:
        forward[idx] = _normalize_rows(forward[idx - 1] @ pairwise * unary[idx])
    for idx in reversed(steps):
        backward[idx - 1] = _normalize_rows((backward[idx] * unary[idx]) @ pairwise.T)

    non_first = np.flatnonzero(~is_first)
    alpha = forward[non_first - 1]
    beta = (backward * unary)[non_first]
    alpha /= (alpha @ pairwise * beta).sum(axis=1, keepdims=True)
    marginals = _normalize_rows(forward * backward)
    return marginals, alpha.T @ beta * pairwise + _count_boundary_transitions(
        marginals, is_first
    )


def _indices_by_time_step(is_first: np.ndarray) -> list[np.ndarray]:
    """Group token indices by position within their sequence, starting from the second token."""
    tokens = np.arange(len(is_first))
    positions = tokens - np.maximum.accumulate(np.where(is_first, tokens, 0))
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


def _add_boundary_scores(
    emissions: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    scores = emissions.astype(np.float64)
    scores[is_first] += transitions[OUTSIDE]
    scores[np.roll(is_first, -1)] += transitions[:, OUTSIDE]
    return scores


def _count_boundary_transitions(
    probabilities: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    counts = np.zeros((len(TAGS), len(TAGS)))
    counts[OUTSIDE] += probabilities[is_first].sum(axis=0)
    counts[:, OUTSIDE] += probabilities[np.roll(is_first, -1)].sum(axis=0)
    return counts


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
