"""Vectorized tokenization and 64-bit word hashing for batches of texts.

Each hash covers all of the word's bytes, so it is consistent across tasks without a vocabulary.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from lakegauge.llm.batches import to_byte_buffer

# Words up to this length use vectorized hashing, 8 bytes at a time; longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 32
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The shifts and multipliers of the SplitMix64 finalizer.
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_SPLITMIX_FINAL_SHIFT = 31


class Words(NamedTuple):
    """Byte ranges delimited by ASCII whitespace. `offsets` indexes each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def names(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        starts = self.starts
        lengths = self.ends - self.starts
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = mix64(np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64)).take(
            lengths, mode="clip"
        )
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            byte_masks = _PREFIX_MASKS.take(lengths[active] - offset, mode="clip")
            hashes[active] = mix64(
                hashes[active] ^ uint64_view[starts[active] + offset] & byte_masks
            )
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES).tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                padded[starts[i] : starts[i] + lengths[i]]
            )
        return hashes


def find_words(texts: pa.Array) -> Words:
    """Split the texts on ASCII whitespace and return all words in input order."""
    data, byte_offsets = to_byte_buffer(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = ~(prev_in_word & next_in_word)
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(next_in_word & is_boundary)
    return Words(
        data,
        starts,
        np.flatnonzero(prev_in_word & is_boundary),
        np.searchsorted(starts, byte_offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects every output bit."""
    for shift, multiplier in _SPLITMIX_ROUNDS:
        values = values ^ values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> _SPLITMIX_FINAL_SHIFT
    return values
