"""Vectorized Viterbi decoding of the most likely tag sequence for each cell in a batch.

Tags use BIO encoding: 0 is outside any entity, and 2k + 1 and 2k + 2 are the begin and inside tags
of entity type k.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

OUTSIDE_TAG = 0
# Token roles: never part of an entity, only a connector between its words, or any part of it.
NO_PART, JOINT, ANY_PART = range(3)
TOKENS_PER_BATCH = 30_000


def rebatch_by_cell(
    batches: Iterable[pa.RecordBatch], size: int = TOKENS_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Rebatch tokens at cell boundaries, marked by a non-null `cell` on each cell's first token."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        cell_starts = _cell_start_indices(batch)
        if len(cell_starts) and buffered_rows + cell_starts[-1] >= size:
            yield _concat_batches([*buffer, batch[: cell_starts[-1]]])
            buffer = []
            buffered_rows = 0
            batch = batch[cell_starts[-1] :]
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield _concat_batches(buffer)


def viterbi_decode(
    tokens: pa.RecordBatch, weights: np.ndarray, after: np.ndarray
) -> pa.RecordBatch:
    """Return each `cell` whose best path contains entities, with their spans as `names`.

    A span has a `start`, `end` and `kind`. A tag's log-odds are the summed `weights` of the token's
    `features` plus the transition score from the previous tag, given by `after`. A feature index is
    the low 16 bits of a hash. Each token also has a `role`, a `length`, and a `width` that includes
    leading whitespace.
    """
    role, length, width = (
        tokens[name].to_numpy() for name in ("role", "length", "width")
    )
    offsets = np.append(_cell_start_indices(tokens), len(role))
    tags = np.arange(len(after))
    cell_lengths = np.diff(offsets)
    feature_ids = (
        tokens["features"].flatten().to_numpy().astype(np.uint16).reshape(len(role), -1)
    )
    logits = sum(weights.take(ids, axis=0) for ids in feature_ids.T)
    logits, after = (
        scores - scores.max(axis=1, keepdims=True).astype(float)
        for scores in (logits, after)
    )
    log_normalizers = np.log(np.einsum("tn,bn->tb", np.exp(logits), np.exp(after)))

    is_begin = tags % 2 == 1
    is_inside = (tags % 2 == 0) & (tags != OUTSIDE_TAG)
    bio_mask = ~is_inside | ((tags[:, None] + 1) // 2 == tags // 2)
    role_masks = np.array([tags == OUTSIDE_TAG, ~is_begin, tags >= 0])
    after_connector_mask = bio_mask & (is_inside | (tags[:, None] == OUTSIDE_TAG))
    transition_masks = [
        mask & role_mask
        for mask in (bio_mask, after_connector_mask)
        for role_mask in role_masks
    ]
    transitions = np.array(
        [np.where(mask, after, -np.inf).T for mask in transition_masks]
    )
    mask_ids = role + len(role_masks) * (np.roll(role, 1) == JOINT)
    best_scores = np.tile(
        np.where(tags == OUTSIDE_TAG, 0, -np.inf), (len(cell_lengths), 1)
    )
    backpointers = np.zeros(logits.shape, np.int8)
    by_length = np.argsort(-cell_lengths, kind="stable")
    cells_by_step = [
        by_length[:n]
        for n in np.searchsorted(
            -cell_lengths[by_length], -np.arange(cell_lengths.max())
        )
    ]
    for step, cells in enumerate(cells_by_step):
        positions = offsets[cells] + step
        candidate_scores = transitions.take(mask_ids[positions], axis=0)
        candidate_scores += (
            best_scores.take(cells, axis=0) - log_normalizers.take(positions, axis=0)
        )[:, None, :]
        backpointers[positions] = prev_tags = candidate_scores.argmax(axis=2)
        max_scores = np.take_along_axis(
            candidate_scores, prev_tags[:, :, None], axis=2
        )[:, :, 0]
        best_scores[cells] = max_scores + logits.take(positions, axis=0)

    path = np.zeros(len(role), np.int32)
    current_tags = np.where(
        role[offsets[1:] - 1] == JOINT, OUTSIDE_TAG, best_scores.argmax(axis=1)
    )
    for step, cells in reversed(list(enumerate(cells_by_step))):
        positions = offsets[cells] + step
        path[positions], current_tags[cells] = (
            current_tags[cells],
            backpointers[positions, current_tags[cells]],
        )
    first_tokens = np.flatnonzero(is_begin[path])
    last_tokens = np.flatnonzero((path != OUTSIDE_TAG) & ~np.roll(is_inside[path], -1))
    token_ends = np.cumsum(width)
    token_ends -= np.repeat((token_ends - width)[offsets[:-1]], cell_lengths)
    fields = np.array(
        [
            (token_ends - length)[first_tokens],
            token_ends[last_tokens],
            path[first_tokens] // 2,
        ],
        np.int32,
    )
    spans = pa.StructArray.from_arrays(list(fields), ["start", "end", "kind"])
    span_offsets = np.searchsorted(first_tokens, offsets)
    output_arrays = [
        tokens["cell"].take(offsets[:-1]),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
    return pa.record_batch(output_arrays, ["cell", "names"]).filter(
        np.diff(span_offsets) > 0
    )


def _cell_start_indices(tokens: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(tokens["cell"].is_valid().to_numpy(zero_copy_only=False))


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (combined,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return combined
