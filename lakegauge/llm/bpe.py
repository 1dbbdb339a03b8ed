"""Byte-pair encoding and decoding using the vocabulary file of a byte-level tokenizer.

Each distinct word in a batch is encoded only once. The symbols of all those words are stored in one
flat array, and each iteration merges the lowest-ranked pair of every word in one vectorized step.
"""

import itertools
import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakegauge.llm.batches import (
    Columns,
    filter_list_items,
    list_offsets,
    map_texts,
    to_byte_buffer,
    split_words,
)

# Larger batches contain more duplicate words, each of which is encoded only once.
ENCODING_BATCH_BYTES = 4 * 1024**2

_NO_MERGE = np.iinfo(np.int32).max
_SPECIAL_TOKEN_MARKER = b"\xff"
# Latin, Cyrillic, punctuation and Han characters that are stable across recent Unicode versions.
_STABLE_CHAR_RANGES = (
    r"!-~\x{A1}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}"
)
# Tokenizer config for lowercasing, then splitting into words, single digits and runs of symbols.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

Expansion = Callable[[pa.Array], pa.ListArray]


def encode_documents(docs: DataFrame, tokenizer: "BytePairTokenizer") -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including duplicates.

    Null or empty text has no tokens. Even a very long text is encoded by a single task, and its
    IDs must fit within the 2 GiB row limit.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return ((batch["doc_id"], tokenizer.encode(batch["text"])) for batch in batches)

    schema = "doc_id long, ids array<int>"
    return map_texts(
        docs.select("doc_id", "text"), encode, schema, ENCODING_BATCH_BYTES
    )


def decode_documents(encoded: DataFrame, tokenizer: "BytePairTokenizer") -> DataFrame:
    """Return `doc_id` and the text `decoded` from `ids` for every row, skipping unknown IDs."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded.select("doc_id", decode("ids").alias("decoded"))


def round_trip(docs: DataFrame, tokenizer: "BytePairTokenizer") -> DataFrame:
    """Encode and decode every row in one pass, returning `doc_id`, `ids` and `decoded`."""

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = tokenizer.encode(batch["text"])
            yield batch["doc_id"], ids, tokenizer.decode(ids)

    schema = "doc_id long, ids array<int>, decoded string"
    return map_texts(
        docs.select("doc_id", "text"), encode_and_decode, schema, ENCODING_BATCH_BYTES
    )


class MergeTable:
    """A vocabulary's BPE merge rules, stored as sorted pair keys and their ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        ids = [[vocabulary[token] for token in (a, b, a + b)] for a, b in merges]
        left, right, self.results = np.array(ids, np.int32).reshape(-1, 3).T
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self.results] = ranks = np.arange(len(merges), dtype=np.int32)
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after the merges that make its two parts"
            )
        keys = self._keys(left, right)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(ranks[order], np.int32(_NO_MERGE))
        self.longest_token = max(map(len, vocabulary))

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply the merges within each word delimited by `offsets`. Words must be non-empty."""
        tokens = np.full(len(symbols), -1, np.int32)
        source_idx = np.arange(len(symbols), dtype=np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks = self._ranks_at(symbols, is_last, source_idx)
        while len(symbols):
            word_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            word_min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            active = word_min_ranks != _NO_MERGE
            tokens[source_idx[~active]] = symbols[~active]

            idx = self._due(ranks, word_min_ranks)
            symbols[idx], is_last[idx], active[idx + 1] = (
                self.results[ranks[idx]],
                is_last[idx + 1],
                False,
            )
            ranks[idx] = ranks[idx - 1] = -1
            symbols = symbols[active]
            is_last = is_last[active]
            source_idx = source_idx[active]
            ranks = ranks[active]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(symbols, is_last, stale_idx)
        return filter_list_items(pa.ListArray.from_arrays(offsets, tokens), tokens >= 0)

    def _ranks_at(
        self, symbols: np.ndarray, is_last: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Look up the ranks of the pairs starting at the given indices, using binary search."""
        keys = self._keys(symbols[idx], symbols.take(idx + 1, mode="clip"))
        key_idx = np.searchsorted(self.keys, keys)
        return np.where(
            (self.keys[key_idx] == keys) & ~is_last[idx], self.ranks[key_idx], _NO_MERGE
        )

    def _due(self, ranks: np.ndarray, word_min_ranks: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs to merge in this iteration.

        Besides each word's lowest-ranked pair, a pair can merge if no lower-ranked pair is within
        the maximum token length, since no other merge can consume its symbols first. This keeps
        the iteration count low even for a word of a million characters.
        """
        window = self.longest_token
        window_mins = np.minimum.reduceat(ranks, np.arange(0, len(ranks), window))
        padded = np.pad(window_mins, 1, mode="edge")
        local_mins = np.minimum(
            window_mins, np.minimum(padded[:-2], padded[2:])
        ).repeat(window)[: len(ranks)]
        idx = np.flatnonzero(
            ((ranks == word_min_ranks) | (ranks == local_mins)) & (ranks != _NO_MERGE)
        )
        # Pairs overlap in a run such as "aaaaa", so merge every other one from the start of the run.
        overlaps = ranks[idx - 1] == ranks[idx]
        continues_run = overlaps & (np.diff(idx, prepend=-2) == 1)
        run_start = np.maximum.accumulate(
            np.where(continues_run, 0, np.arange(len(idx)))
        )
        return idx[~overlaps[run_start] & ((idx - idx[run_start]) % 2 == 0)]

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class BytePairTokenizer:
    """A byte-level BPE tokenizer, loaded from a `tokenizer.json` file on the driver.

    Token IDs match those of the `tokenizers` library without added special tokens, truncation or
    padding; a special token that appears literally in a text gets its own ID. The library is only
    used to pre-tokenize text where its Unicode tables matter. This module merges and decodes.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        _validate_tokenizer_spec(spec)
        vocabulary = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(vocabulary, pairs)

        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self.byte_values = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.inner_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self.final_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        hf_tokenizer = Tokenizer.from_str(content)
        self.normalizer = hf_tokenizer.normalizer
        self.splitter = hf_tokenizer.pre_tokenizer
        self.by_word = (spec["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS
        self.by_word &= (
            spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
        )
        self.piece_or_break = _expand_unicode_classes(f"{_PRE_TOKEN_PATTERN}|\n")

        to_bytes = self._bytes_of if decoder else str.encode
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )
        self.separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        if not self.by_word:
            return _expand_items(self._pieces(texts), self._piece_ids)
        return _expand_items(
            split_words(texts),
            lambda words: _expand_items(self._word_pieces(words), self._piece_ids),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to text. If no decoder is configured, join tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        ids = filter_list_items(ids, (flat_ids >= 0) & (flat_ids < len(self.spellings)))
        tokens = pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values))
        if tokens.values.null_count:
            tokens = filter_list_items(
                tokens, tokens.values.is_valid().to_numpy(zero_copy_only=False)
            )
        joined = pc.binary_join(tokens, pa.scalar(self.separator, pa.binary()))
        return pa.array(
            (text.decode(errors="replace") for text in joined.to_pylist()), pa.string()
        )

    def _word_pieces(self, words: pa.Array) -> pa.ListArray:
        needs_fallback = pc.match_substring_regex(words, f"[^{_STABLE_CHAR_RANGES}]")
        for token in self.special_ids:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(words, token))
        return _expand_by_mask(
            words, needs_fallback, self._pieces, self._settled_word_pieces
        )

    def _settled_word_pieces(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize all words in a single regex pass, using a newline to terminate each word."""
        lines, _ = to_byte_buffer(pc.binary_join_element_wise(words, "", "\n"))
        matches = self.piece_or_break.findall(lines.tobytes().decode().lower())
        pre_tokens = pa.array(matches, pa.binary())
        is_newline = pc.equal(pre_tokens, b"\n").to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.flatnonzero(is_newline) + 1)
        return filter_list_items(
            pa.ListArray.from_arrays(offsets, pre_tokens), ~is_newline
        )

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into pre-tokens, which merges never cross, and marked special tokens."""

        def pre_tokenize(text: str) -> Iterator[bytes]:
            for part, is_special in zip(
                self.special.split(text), itertools.cycle([False, True])
            ):
                if is_special:
                    yield _SPECIAL_TOKEN_MARKER + part.encode()
                elif part:
                    normalized = (
                        self.normalizer.normalize_str(part) if self.normalizer else part
                    )
                    for pre_token, _ in self.splitter.pre_tokenize_str(normalized):
                        yield self._bytes_of(pre_token)

        return pa.array(
            [list(pre_tokenize(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _piece_ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        def encode_special(special_tokens: pa.Array) -> pa.ListArray:
            ids = [
                [self.special_ids[token[1:].decode()]]
                for token in special_tokens.to_pylist()
            ]
            return pa.array(ids, pa.list_(pa.int32()))

        def encode_ordinary(ordinary_tokens: pa.Array) -> pa.ListArray:
            data, offsets = to_byte_buffer(ordinary_tokens)
            symbols = self.inner_ids[data]
            symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
            return self.merges.apply(symbols, offsets)

        return _expand_by_mask(
            pre_tokens,
            pc.starts_with(pre_tokens, _SPECIAL_TOKEN_MARKER),
            encode_special,
            encode_ordinary,
        )

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self.byte_values).encode("latin-1")


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _expand_unicode_classes(pattern: str) -> re.Pattern:
    """Compile `pattern` with Unicode classes expanded to explicit ranges, for speed (BMP only)."""
    bmp_chars = "".join(map(chr, range(2**16)))
    for unicode_class in (r"\p{L}", r"\p{N}"):
        runs = regex.findall(f"{unicode_class}+", bmp_chars)
        pattern = pattern.replace(
            unicode_class, "".join(f"{run[0]}-{run[-1]}" for run in runs)
        )
    return re.compile(pattern)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next code point from 256."""
    replacement_chars = map(chr, itertools.count(256))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(replacement_chars)
        for c in characters
    ]


def _expand_items(lists: pa.ListArray, expand: Expansion) -> pa.ListArray:
    """Flat-map `expand` over the items of each list, evaluating it once per distinct item."""
    items = lists.flatten().dictionary_encode()
    expanded = expand(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(
        list_offsets(expanded)[list_offsets(lists)], expanded.flatten()
    )


def _expand_by_mask(
    items: pa.Array, condition: pa.Array, if_true: Expansion, if_false: Expansion
) -> pa.ListArray:
    """Expand items with `if_true` where `condition` holds, else `if_false`, preserving order."""
    mask = condition.to_numpy(zero_copy_only=False)
    combined = pa.concat_arrays(
        [if_true(items.filter(mask)), if_false(items.filter(~mask))]
    )
    return combined.take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )
