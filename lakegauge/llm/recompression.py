"""Recompression: repeatedly compress runs and pairs so that equal passages parse consistently.

See Jeż, "Recompression: a simple and powerful technique for word equations", 2016. Each round
replaces every run with a symbol derived from its symbol and length, partitions the symbols into
left and right sets, and replaces every adjacent left-right pair with a new symbol. A symbol's id is
a hash of its parts, and its side is a hash of its id and the round number. Ids are therefore
globally consistent without shuffling a shared dictionary.

Only the boundary symbols of a window can merge with the surrounding text, so each step pops them.
The remaining interior depends only on the window's words, as do the popped symbols, which
eventually cover the whole window (I, "Longest common extensions with recompression", 2017).
"""

import math

import numpy as np

from lakegauge.llm.word_names import mix64

# The first three 64-bit xxHash primes: one for each half of a signature, and one for run lengths.
_HASH_MULTIPLIERS = np.array([[0x9E3779B185EBCA87], [0xC2B2AE3D27D4EB4F]], np.uint64)
_HASH_INCREMENT = np.uint64(0x165667B19E3779F9)


class RecompressionState:
    """A text's current symbol sequence and the interiors of the tracked windows.

    Attributes:
        names, borders: Each symbol's id and starting word offset. The last border is the text's end.
        windows, first, last: Indices of the windows with a non-empty interior, and of the first and
            last symbol of each interior.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, window_size: int):
        self.names = words
        self.borders = np.arange(len(words) + 1)
        self.round_no = 0
        self.windows = np.arange(len(starts))
        self.first = starts
        self.last = starts + window_size - 1

    def name_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Compress all runs. Pop and return each interior's first and last run, clipped to it."""
        is_run_start = np.append(True, self.names[1:] != self.names[:-1])
        run_idx = np.cumsum(is_run_start) - 1
        boundaries = np.flatnonzero(np.append(is_run_start, True))
        first = run_idx.take(self.first)
        last = run_idx.take(self.last)
        stop = self.last + 1
        popped = (
            self._run_at(
                self.first, np.minimum(boundaries.take(first + 1), stop) - self.first
            ),
            self._run_at(
                self.last, stop - np.maximum(boundaries.take(last), self.first)
            ),
        )
        self._replace(
            self._run_at(boundaries[:-1], np.diff(boundaries)),
            boundaries,
            first + 1,
            last - 1,
        )
        return popped

    def name_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Compress all left-right pairs.

        Pop and return each interior's first and last symbol if it could pair with a symbol outside
        the interior. Return zero for symbols that are not popped.
        """
        self.round_no += 1
        symbols = self.names
        hashes = mix64(self.names + np.uint64(self.round_no))
        is_left = hashes.view(np.int64) < 0
        merges_with_next = is_left & ~np.append(is_left[1:], True)
        is_group_start = ~np.roll(merges_with_next, 1)
        group_idx = np.cumsum(is_group_start) - 1
        boundaries = np.flatnonzero(np.append(is_group_start, True))
        pop_first = ~is_left.take(self.first)
        pop_last = is_left.take(self.last)
        popped = (
            symbols.take(self.first) * pop_first,
            symbols.take(self.last) * pop_last,
        )
        first = group_idx.take(self.first) + pop_first
        last = group_idx.take(self.last) - pop_last
        merged_symbols = np.where(
            merges_with_next, mix64(hashes + np.roll(symbols, -1)), symbols
        )
        self._replace(merged_symbols.take(boundaries[:-1]), boundaries, first, last)
        return popped

    def _run_at(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            self.names.take(positions) + (lengths - 1).view(np.uint64) * _HASH_INCREMENT
        )

    def _replace(
        self,
        symbols: np.ndarray,
        boundaries: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ):
        self.names, self.borders = symbols, self.borders.take(boundaries)
        has_interior = first <= last
        self.windows, self.first, self.last = (
            self.windows[has_interior],
            first[has_interior],
            last[has_interior],
        )


def signatures(words: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the popped symbols of the `window_size` words at each start into two 64-bit integers.

    Two windows have the same signature if and only if their words match, barring hash collisions.
    """
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1)
    coverage_deltas[window_size:] -= coverage_deltas[:-window_size].copy()
    is_covered = np.cumsum(coverage_deltas[:-1]) > 0
    state = RecompressionState(
        words[is_covered], np.cumsum(is_covered).take(starts) - 1, window_size
    )
    hashes = np.zeros((len(_HASH_MULTIPLIERS), len(starts)), np.uint64)
    while len(state.windows):
        for step in (state.name_runs, state.name_pairs):
            active = state.windows if len(state.windows) < len(starts) else slice(None)
            left, right = step()
            hashes[:, active] = (
                hashes[:, active] * _HASH_MULTIPLIERS + left
            ) * _HASH_MULTIPLIERS + right
    return mix64(hashes).T


def compute_anchors(
    words: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return an anchor hash of high-level interior symbols for the `window_size` words at each start.

    Equal windows get equal anchors regardless of position. The number of rounds is chosen so that
    an interior typically retains most of its words. The anchor is the maximum hash over the
    shortest symbol chains that span a third of the window: long enough to be rare, and short enough
    to be shared by consecutive windows. A window with no such chain falls back to its signature.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    state = RecompressionState(words, starts, window_size)
    min_span = math.ceil(window_size / 3)
    for _ in range(max(window_size.bit_length() - 3, 1)):
        state.name_runs()
        state.name_pairs()
    offsets = state.borders
    word_to_symbol = np.repeat(np.arange(len(state.names)), np.diff(offsets))
    prefix_hashes = np.cumsum(
        mix64(np.roll(state.names, 1) * _HASH_INCREMENT + state.names)
    )
    chain_hashes = (
        state.names
        + prefix_hashes.take(
            word_to_symbol.take(offsets[:-1] + min_span - 1, mode="clip")
        )
        - prefix_hashes
    )

    max_chain_start = offsets.take(state.last + 1) - min_span
    has_chain = max_chain_start >= offsets.take(state.first)
    anchors = np.empty(len(starts), np.uint64)
    needs_fallback = np.ones(len(starts), bool)
    needs_fallback[state.windows[has_chain]] = False
    anchors[~needs_fallback] = _range_max(
        chain_hashes,
        state.first[has_chain],
        word_to_symbol.take(max_chain_start[has_chain]),
    )
    anchors[needs_fallback] = signatures(words, starts[needs_fallback], window_size)[
        :, 0
    ]
    return mix64(anchors)


def _range_max(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the maximum value in each inclusive range, using a sparse table."""
    levels = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    level_tables = [values]
    for level in range(levels.max(initial=0)):
        level_tables.append(
            np.maximum(level_tables[-1], np.roll(level_tables[-1], -(2**level)))
        )
    sparse_table = np.concatenate(level_tables)
    offsets = levels * len(values)
    return np.maximum(
        sparse_table.take(offsets + first),
        sparse_table.take(offsets + last + 1 - (1 << levels)),
    )
