"""Vectorized tokenization and feature extraction for the secret tagger.

A token is a run of letters, digits and non-ASCII characters, or a run of one punctuation mark.
Each line is one sequence, and only file-level features cross line boundaries.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakegauge.llm.batches import lengths_to_offsets, to_byte_buffer
from lakegauge.llm.crf import FEATURE_BITS

# Keywords that often precede a secret; the tagger learns how much weight to give them.
CUES = b"password passwd pwd pass passphrase secret token auth credential key bearer basic".split()

_CUE_WINDOW = 4
_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _FOREIGN, _MARK = (1 << bit for bit in range(6))
_CHAR_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase.encode(),
    _UPPER: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _BEYOND_HEX: (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    _FOREIGN: bytes(range(128, 256)),
    _MARK: string.punctuation.encode(),
}
_CHAR_CLASS_FLAGS = np.array(
    [
        sum(flag for flag in _CHAR_CLASS_MEMBERS if byte in _CHAR_CLASS_MEMBERS[flag])
        for byte in range(256)
    ],
    np.uint8,
)
# A run of bytes in the same group is one token. Whitespace maps to " " and word characters to "a".
_BYTE_GROUP = np.where(
    _CHAR_CLASS_FLAGS & ~np.uint8(_MARK), ord("a"), np.arange(256)
).astype(np.uint8)
_BYTE_GROUP[list(string.whitespace.encode())] = ord(" ")
_SIZE_CLASS = np.searchsorted(
    [1, 2, 3, 4, 6, 8, 12, 16, 20, 28, 40], np.arange(41), "right"
)
# Punctuation that occurs inside keys and passwords as often as between values.
_IS_INNER_PUNCTUATION = np.isin(np.arange(256), list(b"\0+/_-.!#$%&*"))
_TRANSITION_RATE_BINS = [0.01, 0.15, 0.22, 0.3]
_FILE_SHARE_BINS = [0.01, 0.05, 0.25]
_HEAD_BYTES, _TAIL_BYTES = 4, 5
_LOWER_CASE_MASK = np.uint64(0x2020202020202020)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenSpans:
    """Token start and end positions for a batch of texts, as byte offsets into the batch."""

    def __init__(self, texts: pa.Array):
        lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.text_offsets = to_byte_buffer(lines)
        byte_groups = _BYTE_GROUP[self.data]
        run_starts = np.flatnonzero(
            np.append(True, byte_groups[1:] != byte_groups[:-1])
        )
        token_runs = np.flatnonzero(byte_groups[run_starts] != ord(" "))
        self.starts = run_starts[token_runs]
        self.ends = run_starts[token_runs + 1]
        is_first = np.zeros(len(token_runs) + 1, bool)
        is_first[
            np.searchsorted(self.starts, np.flatnonzero(self.data == ord("\n")))
        ] = True
        is_first[0] = True
        self.is_first = is_first[:-1]

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of hashed feature indices per feature template, with one per token."""
        for template_id, values in enumerate(self._templates()):
            salted = values.astype(np.uint64, copy=False) + np.uint64(
                template_id << 56 | template_id
            )
            yield (salted * _GOLDEN_RATIO >> 64 - FEATURE_BITS).view(np.int64)

    def code_points(self, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets to row indices and code point offsets within each row's text."""
        rows = np.searchsorted(self.text_offsets, byte_offsets, "right") - 1
        text_starts = self.text_offsets[rows]
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        extra_bytes = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return rows, byte_offsets - text_starts - extra_bytes

    def _templates(self) -> Iterator[np.ndarray]:
        lengths = self.ends - self.starts
        length_bin = _SIZE_CLASS.take(lengths, mode="clip")
        byte_flags = _CHAR_CLASS_FLAGS[self.data]
        token_flags = np.bitwise_or.reduceat(byte_flags, self.starts).astype(np.int64)
        char_class = byte_flags & (_LOWER | _UPPER | _DIGIT)
        # Upper to lower case is normal within words; any other class change counts as a transition.
        prev_class = char_class[:-1]
        next_class = char_class[1:]
        is_change = (prev_class != next_class) & (prev_class * next_class != 0)
        is_transition = is_change & ((prev_class != _UPPER) | (next_class != _LOWER))
        token_indices = (
            np.searchsorted(self.starts, np.flatnonzero(is_transition), "right") - 1
        )
        transitions = np.bincount(token_indices, minlength=len(lengths))
        transition_bin = _SIZE_CLASS.take(transitions, mode="clip")
        is_adjacent = self.starts == np.roll(self.ends, 1)
        punct = np.where(token_flags == _MARK, self.data[self.starts], 0).astype(
            np.int64
        )
        coarse_shape = (
            token_flags
            | punct << 6
            | is_adjacent << 14
            | np.roll(is_adjacent, -1) << 15
        )
        shape = coarse_shape | length_bin << 16 | transition_bin << 20
        suffix_length = np.minimum(lengths, _TAIL_BYTES)
        suffix = (
            self._spelling(self.ends - suffix_length, suffix_length) | _LOWER_CASE_MASK
        )
        prefix = self._spelling(self.starts, np.minimum(lengths, _HEAD_BYTES))

        yield from (
            coarse_shape,
            shape,
            token_flags | length_bin << 6,
            token_flags | transition_bin << 6,
            prefix,
        )
        yield from (self._beside(suffix, offset) for offset in (-4, -3, -2, -1, 1))
        yield from (
            self._beside(coarse_shape, offset) << 16 | coarse_shape
            for offset in (-1, 1)
        )
        yield from (self._beside(shape, offset) for offset in (-2, 2))
        yield self._file_kind(punct) << 6 | token_flags
        starts_compound = ~(
            is_adjacent
            & _IS_INNER_PUNCTUATION[punct]
            & np.roll(_IS_INNER_PUNCTUATION[punct], 1)
        )
        compound = _compound_token_features(
            starts_compound, lengths, transitions, self._is_announced(suffix, punct)
        )
        position = starts_compound << 1 | np.roll(starts_compound, -1)
        yield from (
            compound << 2 | position,
            compound >> 3 << 1 | starts_compound,
            position << 1 | (punct > 0),
        )
        yield self._beside(compound, -1) >> 3 << 9 | punct << 1 | is_adjacent

    def _is_announced(self, suffix: np.ndarray, punct: np.ndarray) -> np.ndarray:
        """Flag tokens that closely follow one of the `CUES` or the `//` of a URL."""
        cues = np.array(
            [int.from_bytes(cue[-_TAIL_BYTES:], "little") for cue in CUES], np.uint64
        )
        starts_url = (punct == ord("/")) & (np.roll(punct, 1) == ord(":"))
        is_cue = np.isin(suffix, cues | _LOWER_CASE_MASK) | starts_url
        return np.any(
            [self._beside(is_cue, -lag) for lag in range(1, _CUE_WINDOW + 1)], axis=0
        )

    def _file_kind(self, punct: np.ndarray) -> np.ndarray:
        """Return the binned assignment and punctuation densities of each token's text."""
        boundaries = np.searchsorted(self.starts, self.text_offsets)
        token_counts = np.diff(boundaries)
        assignment_bin, punct_bin = (
            np.searchsorted(
                _FILE_SHARE_BINS,
                np.diff(lengths_to_offsets(mask)[boundaries]) / (token_counts + 1),
            )
            for mask in ((punct == ord("=")) | (punct == ord(":")), punct > 0)
        )
        return np.repeat(assignment_bin << 2 | punct_bin, token_counts)

    def _spelling(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack the bytes at each start offset into one integer. Lengths must be less than eight."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return windows[starts] & ((1 << 8 * lengths) - 1).view(np.uint64)

    def _beside(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` tokens away from each token, or zero outside its line."""
        shifted = np.roll(values, -offset)
        line_starts = np.flatnonzero(self.is_first)
        for step in range(min(0, -offset), max(0, -offset)):
            shifted.put(line_starts + step, 0, mode="wrap")
        return shifted


def _compound_token_features(
    starts_compound: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    follows_cue: np.ndarray,
) -> np.ndarray:
    """Encode the cue flag, length and transition rate of the compound that each token is in."""
    boundaries = np.flatnonzero(np.append(starts_compound, True))
    total_length, total_transitions = (
        np.diff(lengths_to_offsets(values)[boundaries])
        for values in (lengths, transitions)
    )
    length_bin = _SIZE_CLASS.take(total_length, mode="clip")
    transition_bin = np.digitize(
        total_transitions / total_length, _TRANSITION_RATE_BINS
    )
    return np.repeat(
        follows_cue[starts_compound] << 7 | length_bin << 3 | transition_bin,
        np.diff(boundaries),
    )
