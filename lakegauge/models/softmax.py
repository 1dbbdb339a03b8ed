"""Softmax regression on examples that all have the same number of hashed features.

Examples are stored as blocks of 16-bit integers. Within a block, co-occurring features are
dictionary-encoded together, so the weights of a repeated combination are summed only once. In each
iteration, tasks compute partial gradients for their blocks, and only the sum reaches the driver.
"""

import operator
from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

NUM_FEATURES = 2**16

_BATCHES_PER_BLOCK = 6
_USES_PER_COMBINATION = 8
_REMEMBERED_STEPS, _TRIALS = 10, 20
_DECREASE = 1e-4
_FLATTENING = 0.9
_TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
# Per feature group: a lookup table of combinations (one per column) and each example's index in it.
Groups = list[tuple[np.ndarray, np.ndarray]]


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def fit(
    examples: DataFrame, iterations: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights (by feature and label) and biases that predict `label` from `features`.

    A feature is the lowest 16 bits of a hash, and labels are zero-based. Minimizes the mean log
    loss plus an L2 penalty of `ridge` / 2 times the squared weights. If all examples have the same
    label, its bias is infinite; empty input yields a model with no labels.
    """
    blocks = _blocks(examples).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_counts, sums, square_sums = _compute_moments(blocks)
        label_counts, count = np.trim_zeros(label_counts, "b"), label_counts.sum()
        initial_params = np.zeros((NUM_FEATURES + 1, len(label_counts)))
        if np.count_nonzero(label_counts) < 2:
            return initial_params[:-1], np.where(label_counts > 0, np.inf, 0)

        # Optimize over standardized features, which converges in far fewer iterations.
        mean = sums / count
        std = np.sqrt(np.maximum(square_sums - sums * mean, 0) / (count - 1))
        scale = np.divide(1, std, out=np.zeros(NUM_FEATURES), where=std > 0)[:, None]

        def unstandardize(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            weights = params[:-1] * scale
            return weights, params[-1] - np.einsum("f,fl->l", mean, weights)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, bias = unstandardize(params)
            loss, weight_grad, bias_grad = (
                x / count for x in _log_loss(blocks, weights, bias)
            )
            scaled_grad = scale * (
                weight_grad - np.outer(mean, bias_grad) + ridge * weights
            )
            return loss + ridge / 2 * _dot(weights, weights), np.vstack(
                [scaled_grad, bias_grad]
            )

        initial_params[-1] = np.log1p(label_counts) - np.log1p(label_counts).mean()
        weights, bias = unstandardize(
            _minimize_lbfgs(objective, initial_params, iterations)
        )
        return weights, bias - bias.mean()
    finally:
        blocks.unpersist()


def _blocks(examples: DataFrame) -> RDD:
    """Encode examples as blocks of (`Groups`, labels), partitioned evenly across all cores."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            parts = [b["features"].flatten() for b in chunk], [
                b["label"] for b in chunk
            ]
            columns = [
                [np.concatenate(arrays).astype("<u2").tobytes()] for arrays in parts
            ]
            yield pa.record_batch(columns, ["features", "labels"])

    def encode_block(row: tuple[bytes, bytes]) -> tuple[Groups, np.ndarray]:
        features, labels = (np.frombuffer(buffer, "<u2") for buffer in row)
        groups = []
        max_combinations = min(len(labels) // _USES_PER_COMBINATION, NUM_FEATURES)
        for feature in features.reshape(len(labels), -1).T:
            if groups:
                table, codes = groups[-1]
                pairs, codes = np.unique_inverse(
                    codes.astype(np.uint32) * NUM_FEATURES + feature
                )
                if len(pairs) <= max_combinations:
                    table = np.vstack(
                        [table[:, pairs // NUM_FEATURES], pairs.astype(np.uint16)]
                    )
                    groups[-1] = table, codes.astype(np.uint16)
                    continue
            values, codes = np.unique_inverse(feature)
            groups.append((values[None], codes.astype(np.uint16)))
        return groups, labels

    df = examples.select("features", "label").mapInArrow(
        pack_batches, "features binary, labels binary"
    )
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism).rdd.map(
        encode_block
    )


def _sum_over_blocks(
    blocks: RDD, compute_stats: Callable[[Groups, np.ndarray], tuple]
) -> list[np.ndarray]:
    """Apply `compute_stats` to every block and sum each statistic on the executors."""

    def sum_partition(
        partition: Iterator[tuple[Groups, np.ndarray]],
    ) -> Iterator[tuple]:
        totals = ()
        for groups, labels in partition:
            stats = compute_stats(
                [(table, codes.astype(np.intp)) for table, codes in groups], labels
            )
            totals = tuple(map(operator.iadd, totals, stats)) or stats
        return enumerate(totals)

    totals = (
        blocks.mapPartitions(sum_partition).reduceByKey(operator.add, 1).collectAsMap()
    )
    return [totals[i] for i in sorted(totals)]


def _compute_moments(blocks: RDD) -> list[np.ndarray]:
    """Compute the label counts and each feature's sum and sum of squares."""

    def compute_stats(groups: Groups, labels: np.ndarray) -> tuple:
        features = np.vstack([table.take(codes, axis=1) for table, codes in groups])
        # Account for hash collisions between features of the same example.
        counts = np.array(
            [(features == row).sum(axis=0, dtype=np.uint16) for row in features]
        )
        sums = (
            np.bincount(features.ravel(), w, NUM_FEATURES)
            for w in (None, counts.ravel())
        )
        return np.bincount(labels, minlength=NUM_FEATURES), *sums

    return _sum_over_blocks(blocks, compute_stats) or list(np.zeros((3, NUM_FEATURES)))


def _log_loss(blocks: RDD, weights: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
    """Compute the total log loss and its gradients with respect to the weights and biases."""
    broadcast_weights = blocks.context.broadcast(weights)

    def sum_in_place(arrays: Iterator[np.ndarray]) -> np.ndarray:
        return reduce(operator.iadd, arrays)

    def compute_stats(groups: Groups, labels: np.ndarray) -> tuple:
        logits = sum_in_place(
            sum_in_place(
                broadcast_weights.value.take(row, axis=0) for row in table
            ).take(codes, axis=0)
            for table, codes in groups
        )
        logits = np.add(logits.T, bias[:, None], order="C")
        logits -= logits.max(axis=0)
        target_index = (labels, np.arange(len(labels)))
        errors = np.exp(logits)
        exp_sums = errors.sum(axis=0)
        errors /= exp_sums
        errors[target_index] -= 1
        weight_grad = np.zeros((len(bias), NUM_FEATURES))
        features = np.concatenate([table.ravel() for table, _ in groups], dtype=np.intp)
        for label, label_errors in enumerate(errors[1:], 1):
            sums = [
                np.tile(np.bincount(codes, label_errors), len(table))
                for table, codes in groups
            ]
            weight_grad[label] = np.bincount(
                features, np.concatenate(sums), NUM_FEATURES
            )
        # Each example's errors sum to zero, so the gradient for label 0 follows from the others.
        weight_grad[0] = -weight_grad.sum(axis=0)
        return (
            (np.log(exp_sums) - logits[target_index]).sum(),
            weight_grad.T,
            errors.sum(axis=1),
        )

    try:
        return _sum_over_blocks(blocks, compute_stats)
    finally:
        broadcast_weights.destroy()


def _minimize_lbfgs(
    objective: Objective, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimize `objective` with L-BFGS, stopping early on convergence or a failed line search."""
    (loss, gradient), history = objective(params), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(iterations):
        grad_norm = np.sqrt(_dot(gradient, gradient))
        if grad_norm <= _TOLERANCE * loss:
            break
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(param_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        if history:
            _, grad_delta, curvature = history[-1]
            direction *= curvature / _dot(grad_delta, grad_delta)
        for param_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - _dot(grad_delta, direction) / curvature
            ) * param_delta

        start = _LineSearchPoint(0, loss, _dot(gradient, direction), gradient)
        result = _line_search(
            objective, params, direction, start, 1 if history else 1 / grad_norm
        )
        if result is None:
            break
        param_delta = result.step * direction
        grad_delta = result.gradient - gradient
        history.append((param_delta, grad_delta, _dot(param_delta, grad_delta)))
        params = params + param_delta
        loss = result.loss
        gradient = result.gradient
    return params


def _line_search(
    objective: Objective,
    params: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Find a step along `direction` that meets the strong Wolfe conditions, or return None."""
    low, high = start, None
    for _ in range(_TRIALS):
        loss, gradient = objective(params + step * direction)
        trial = _LineSearchPoint(step, loss, _dot(gradient, direction), gradient)
        if loss > start.loss + _DECREASE * step * start.slope or loss >= low.loss:
            high = trial
        elif abs(trial.slope) <= _FLATTENING * abs(start.slope):
            return trial
        elif trial.slope * (high.step - low.step if high else 1) >= 0:
            low, high = trial, low
        else:
            low = trial
        step = _cubic_minimum(low, high) if high else 1.5 * step
    return None


def _cubic_minimum(*endpoints: _LineSearchPoint) -> float:
    """Return the step that minimizes the cubic interpolant, clipped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda point: point.step)
    span = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / span
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2 or 1)
    return right.step - span * np.clip(fraction, 0.1, 0.9)


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("fl,fl->", left, right)
