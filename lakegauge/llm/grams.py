"""Encode word n-grams as 64-bit keys.

An n-gram's key is derived from the keys of its context (all but the last word) and its suffix (all
but the first word). The lowest three bits store its length, so all lengths can share one table.
"""

import numpy as np
import pyarrow as pa
import xxhash

from lakegauge.llm.batches import ranges
from lakegauge.llm.word_names import find_words

MAX_ORDER = 7
MAX_RUN_LENGTH = 8

# Special tokens contain a space, so they can never match a real word.
START, END = "<text start>", "<text end>"
REPEAT_TOKENS = [f"<repeat {position}>" for position in range(MAX_RUN_LENGTH)]

_LENGTH_MASK = np.uint64(MAX_ORDER)
# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all tokens and the word count of each text.

    Each text becomes `order` - 1 start tokens, its words and an end token. A word that repeats the
    previous one is replaced by a token for its position in the run, so that repetition has the same
    surprisal for common and rare words.
    """
    words = find_words(texts)
    keys = _to_unigram_keys(words.names())
    n_words = np.diff(words.offsets)
    repeats = np.setdiff1d(np.flatnonzero(keys[1:] == keys[:-1]) + 1, words.offsets)
    run_starts = np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    run_positions = repeats - np.maximum.accumulate(run_starts)
    keys[repeats] = marker_keys(*REPEAT_TOKENS).take(run_positions, mode="clip")

    start_key, end_key = marker_keys(START, END)
    padded_offsets = words.offsets + order * np.arange(len(words.offsets))
    tokens = np.full(padded_offsets[-1], start_key)
    tokens[ranges(padded_offsets[:-1] + order - 1, n_words)] = keys
    tokens[padded_offsets[1:] - 1] = end_key
    return tokens, n_words


def target_positions(n_words: np.ndarray, order: int) -> np.ndarray:
    """Return the indices of the words and end tokens; start tokens serve only as context."""
    return ranges(np.cumsum(n_words + order) - n_words - 1, n_words + 1)


def ngram_keys(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, for each length from 1 to `order`."""
    keys = np.empty((order, len(tokens)), np.uint64)
    keys[:1] = tokens
    for lower_order, higher_order in zip(keys[:-1], keys[1:], strict=True):
        np.add(_hash_context(np.roll(lower_order, 1)), lower_order, out=higher_order)
    return keys


def ngram_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the number of tokens in each n-gram."""
    return (keys & _LENGTH_MASK).astype(np.int32)


def suffix_keys(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram's suffix, or zero (the empty n-gram) for unigrams."""
    return np.where(ngram_lengths(keys) > 1, keys - _hash_context(contexts), 0)


def marker_keys(*markers: str) -> np.ndarray:
    """Return the unigram keys of the given special tokens."""
    return _to_unigram_keys(
        np.array([xxhash.xxh3_64_intdigest(marker) for marker in markers], np.uint64)
    )


def _to_unigram_keys(hashes: np.ndarray) -> np.ndarray:
    return hashes & ~_LENGTH_MASK | np.uint64(1)


def _hash_context(keys: np.ndarray) -> np.ndarray:
    return _to_unigram_keys((keys ^ keys >> 32) * _HASH_MULTIPLIER)
