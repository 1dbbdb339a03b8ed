"""Learn from noisy votes: estimate each labeler's reliability, then fit a classifier.

Both steps only need the count of each combination of votes and features. Spark aggregates these
over all candidates, and the number of combinations is bounded regardless of corpus size.
"""

import numpy as np

from lakegauge.llm.logistic import fit_logistic, sigmoid

PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.55, 0.995)
# Prior for a labeler's coverage: the fraction of positive examples on which it does not abstain.
ASSUMED_COVERAGE = 0.7

_EM_ITERATIONS = 100
_VOTE_DROPOUT_WEIGHT = 0.05
_VOTE_RIDGE, _TRAIT_RIDGE = 0.01, 2.0


def estimate_reliabilities(
    votes: np.ndarray,
    known_positive: np.ndarray,
    counts: np.ndarray,
    priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each combination's probability of being positive.

    Votes are 1, -1, or 0 to abstain; `known_positive` marks confirmed positive combinations. Uses
    Dawid-Skene (1979) expectation-maximisation, weighting `priors` as `PRIOR_VOTES` pseudo-counts.

    The prior for candidates with no votes is estimated jointly: the rate at which each labeler
    misses positives found by the others gives the expected number missed by all of them.
    """
    is_labeled = known_positive | votes.any(axis=1)
    reliabilities, unlabeled_prior = priors, 0.0
    for _ in range(_EM_ITERATIONS):
        log_odds = votes @ np.log(reliabilities / (1 - reliabilities))
        posteriors = np.where(
            known_positive,
            1.0,
            np.where(is_labeled, sigmoid(log_odds), unlabeled_prior),
        )
        positive_counts = counts * posteriors
        n_correct = positive_counts @ (votes > 0) + (counts - positive_counts) @ (
            votes < 0
        )
        accuracies = (n_correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = np.clip(accuracies, *RELIABILITY_RANGE)

        n_covered = positive_counts @ (votes != 0) + PRIOR_VOTES * ASSUMED_COVERAGE
        n_missed = positive_counts.sum() * np.prod(
            1 - n_covered / (positive_counts.sum() + PRIOR_VOTES)
        )
        unlabeled_prior = n_missed / max(
            counts[~is_labeled].sum() + PRIOR_VOTES, n_missed
        )
    return reliabilities, posteriors


def fit_classifier(
    votes: np.ndarray, features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic weights for each labeler's vote of -1, 0 and 1, and for the binary `features`.

    The data is augmented with low-weight copies of each combination, masking one vote at a time.
    This dropout trains the features to compensate when a labeler abstains.
    """
    n_labelers = votes.shape[1]
    augmented = np.vstack([votes, *(votes * mask for mask in 1 - np.eye(n_labelers))])
    design_matrix = np.hstack(
        [augmented < 0, augmented > 0, np.tile(features, (n_labelers + 1, 1))]
    ).astype(float)
    sample_weights = np.concatenate(
        [counts, np.tile(counts * _VOTE_DROPOUT_WEIGHT, n_labelers)]
    )
    penalties = np.repeat(
        [_VOTE_RIDGE, _TRAIT_RIDGE], [2 * n_labelers, features.shape[1]]
    )
    weights, _ = fit_logistic(
        design_matrix, np.tile(soft_labels, n_labelers + 1), sample_weights, penalties
    )
    negative_weights, positive_weights, feature_weights = np.split(
        weights, [n_labelers, 2 * n_labelers]
    )
    return (
        np.column_stack([negative_weights, np.zeros(n_labelers), positive_weights]),
        feature_weights,
    )
