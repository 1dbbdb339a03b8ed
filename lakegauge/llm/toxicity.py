"""Score toxicity by comparing how well windows compress with toxic and non-toxic dictionaries.

Each class has two zstandard dictionaries. The text dictionary is built by zstandard's trainer from
windows of raw text; it captures style and spelling, but random subword matches can mask the signal
from a few toxic words. For the code dictionary, each word is encoded as two fixed-width hash codes,
one for its stem and one for the full word, which rules out shorter matches; it holds the class's
discriminative codes. Thresholds and weights are calibrated on held-out texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    Columns,
    to_binary_array,
    list_offsets,
    map_texts,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
    split_words,
)
from lakegauge.llm.corpus import bounded_sample, materialize, text_or_empty, words
from lakegauge.llm.logistic import fit_logistic, sigmoid
from lakegauge.toolkit.ordering import top_n_per_group

SAMPLE_SIZE = 20_000
TRAINING_WINDOWS = 10_000
DICTIONARY_BYTES = 32 * 1024
DICTIONARY_CODES = DICTIONARY_BYTES // 8
# A window has at most `WINDOW_WORDS` words, all starting within `WINDOW_BYTES` bytes. Words longer
# than `WORD_LETTERS`, as in scripts without spaces, are split into several tokens.
WINDOW_WORDS = 32
WINDOW_BYTES = 384
WORD_LETTERS = 32
SEGMENT_WINDOWS = 8
STEM_LETTERS = 5
NUM_FOLDS = 4
# Thresholds for a discriminative code: document frequency in its class, lift over the other class,
# and log-likelihood ratio in a G-test.
MIN_DOCUMENTS, MIN_LIFT, MIN_EVIDENCE = 3, 12, 6.0
MIN_SAVING_CANDIDATES = range(1, 9)

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
# Zero padding makes every window compressible; otherwise zstandard would store it uncompressed.
_PADDING_WORDS = 4
_RIDGE_PENALTIES = np.array([0.01, 0.1, 0.1, 10.0])
# The trainer rejects too few or too short samples, so these blank samples are always appended.
_BLANK_SAMPLES = [bytes(32)] * 8
_LEAST_DICTIONARY_BYTES = 1024
_DICTIONARY_BYTES_PER_WINDOW = 16
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class CompressionSavings:
    """Bytes saved per window by the toxic dictionaries, with each text's window `offsets`."""

    on_text: np.ndarray
    on_codes: np.ndarray
    offsets: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-window values for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def evidence(self, min_saving: int) -> np.ndarray:
        """Return per-text features: intercept, toxic density, peak segment count and mean saving.

        The mean saving is clipped at zero so that text unlike either class is not flagged.
        """
        is_toxic = self.on_codes >= min_saving
        n_windows = np.diff(self.offsets)
        prefix_sums = lengths_to_offsets(is_toxic)
        text_ends = np.repeat(self.offsets[1:], n_windows)
        segment_ends = np.minimum(np.arange(len(is_toxic)) + SEGMENT_WINDOWS, text_ends)
        peak_counts = np.maximum.reduceat(
            prefix_sums[segment_ends] - prefix_sums[:-1], self.offsets[:-1]
        )
        density, mean_saving = (
            self.per_text(values) / (n_windows + 1)
            for values in (is_toxic, self.on_text)
        )
        count_features = np.sqrt([density * SEGMENT_WINDOWS, peak_counts])
        return np.column_stack(
            [np.ones(len(peak_counts)), *count_features, np.maximum(mean_saving, 0)]
        )


@dataclass(frozen=True)
class CompressionDictionaries:
    """The (non-toxic, toxic) dictionary pairs for raw text and for word codes."""

    of_text: tuple[bytes, ...] = (b"", b"")
    of_codes: tuple[bytes, ...] = (b"", b"")

    def savings(self, texts: pa.Array) -> CompressionSavings:
        """Compress every window of the texts with every dictionary."""

        def compute_savings(
            windows: np.ndarray, dictionaries: tuple[bytes, ...]
        ) -> np.ndarray:
            non_toxic_sizes, toxic_sizes = (
                np.fromiter(
                    map(len, map(_make_compressor(content).compress, windows)), np.int64
                )
                for content in dictionaries
            )
            return non_toxic_sizes - toxic_sizes

        windows, offsets = _split_into_windows(texts)
        text_savings = compute_savings(
            _windows_to_bytes(windows).to_numpy(zero_copy_only=False), self.of_text
        )
        return CompressionSavings(
            text_savings,
            compute_savings(_windows_to_codes(windows), self.of_codes),
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the toxic window threshold (`min_saving` bytes) and logistic `weights`."""

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    min_saving: int = 1
    weights: tuple[float, ...] = (-10.0, 0.0, 0.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_windows` and `toxic_windows` for each row.

    The score depends only on the row's full text. A null or empty text counts as one non-toxic
    window. Rows are scored independently, regardless of their ids. Each text is scored in full by
    one task, using about ten times its size in memory.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            savings = model.dictionaries.savings(batch["text"])
            scores = sigmoid(savings.evidence(model.min_saving) @ model.weights)
            toxic_windows = savings.per_text(savings.on_codes >= model.min_saving)
            yield batch["doc_id"], scores, np.diff(savings.offsets), toxic_windows

    schema = "doc_id long, score double, n_windows long, toxic_windows long"
    return map_texts(docs.select("doc_id", "text"), score_batches, schema)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    training_windows: int = TRAINING_WINDOWS,
) -> ToxicityModel:
    """Train on at most `sample_size` documents that `labels` marks as `toxic` (1) or not (0).

    Zstandard's trainer gets at most `training_windows` per class, sampled from all their windows.
    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If
    either class has no examples, the returned model classifies every text as non-toxic.
    """
    sample = materialize(
        _sample_training_docs(docs, labels, sample_size), "toxicity-sample"
    )
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    text_dicts = _train_text_dictionaries(sample, training_windows)
    *fold_dicts, final_dicts = map(
        CompressionDictionaries, text_dicts, _build_code_dictionaries(sample)
    )
    return ToxicityModel(final_dicts, *_calibrate(sample, fold_dicts))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled documents as `text`, `toxic` and `fold`, dropping most near-duplicates.

    Duplicates would make every rare word in a toxic text look indicative of toxicity.
    """
    labels_by_id = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = labels_by_id.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    doc_labels = bounded_sample(doc_labels, sample_size)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(doc_labels), "doc_id"
    )

    def shingle_hash(_: Column, start: Column) -> Column:
        return F.xxhash64(F.slice("words", start + 1, _DEDUP_SHINGLE_WORDS))

    min_hash = F.zeroifnull(F.array_min(F.transform("words", shingle_hash))).alias(
        "min_hash"
    )
    unique_docs = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    hashed_docs = unique_docs.withColumn("words", words(F.col("text"))).select(
        "*", min_hash
    )
    hashed_docs = materialize(hashed_docs.drop("words"), "labelled-texts")
    canonical_ids = hashed_docs.groupBy("min_hash", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    fold = F.pmod("min_hash", F.lit(NUM_FOLDS)).cast("int").alias("fold")
    return hashed_docs.join(F.broadcast(canonical_ids), "doc_id", "left_semi").select(
        "text", "toxic", fold
    )


def _train_text_dictionaries(
    sample: DataFrame, max_windows: int
) -> list[tuple[bytes, ...]]:
    """Train both classes' text dictionaries with each fold held out, then on the full sample."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            windows, offsets = _split_into_windows(batch["text"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            yield batch["toxic"].take(row_indices), batch["fold"].take(
                row_indices
            ), _windows_to_bytes(windows)

    def train_pair(held_out_fold: int) -> tuple[bytes, ...]:
        """Train on balanced classes; otherwise the majority class compresses any text better."""
        train_rows = [row for row in sampled_rows if row.fold != held_out_fold]
        class_windows = [
            [bytes(row.window) for row in train_rows if row.toxic == label]
            for label in (0, 1)
        ]
        n_samples = min(map(len, class_windows))
        dict_size = min(
            DICTIONARY_BYTES,
            _LEAST_DICTIONARY_BYTES + n_samples * _DICTIONARY_BYTES_PER_WINDOW,
        )
        train = partial(
            zstandard.train_dictionary, dict_size, k=64, d=8, split_point=1.0
        )
        return tuple(
            train(samples[:n_samples] + _BLANK_SAMPLES).as_bytes()
            for samples in class_windows
        )

    windows = map_texts(sample, explode_windows, "toxic int, fold int, window binary")
    sampled_rows = bounded_sample(windows, max_windows, F.col("toxic") == 1).collect()
    sampled_rows.sort(key=lambda row: (xxhash.xxh3_64_intdigest(row.window), row))
    return [train_pair(held_out_fold) for held_out_fold in range(NUM_FOLDS + 1)]


def _build_code_dictionaries(sample: DataFrame) -> list[tuple[bytes, ...]]:
    """Select each class's discriminative codes with each fold held out, then on the full sample."""

    def extract_distinct_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            codes, offsets = _encode_words(split_words(batch["text"]))
            row_indices = np.repeat(np.arange(len(batch)), 2 * np.diff(offsets))
            pairs = pa.table({"row": row_indices, "code": codes.ravel()})
            pairs = pairs.group_by(["row", "code"], use_threads=False).aggregate([])
            row_indices = pairs["row"].to_numpy()
            yield pairs["code"].to_numpy(), batch["toxic"].take(row_indices), batch[
                "fold"
            ].take(row_indices)

    def count_docs_by_class(held_out_fold: int) -> Column:
        is_train = F.col("fold") != held_out_fold
        return F.array(
            *(F.count_if(is_train & (F.col("toxic") == label)) for label in (0, 1))
        )

    splits = range(NUM_FOLDS + 1)
    counts = map_texts(
        sample, extract_distinct_codes, "code long, toxic int, fold int"
    ).groupBy("code")
    counts = materialize(
        counts.agg(F.array(*map(count_docs_by_class, splits)).alias("counts")),
        "code-counts",
    )
    sums = (
        F.array(*(F.sum(F.col("counts")[k][label]) for label in (0, 1))) for k in splits
    )
    totals = [
        [(total or 0) + 1 for total in pair] for pair in counts.select(*sums).first()
    ]

    label_col = F.col("toxic")
    class_count = F.col("pair")[label_col]
    other_count = F.col("pair")[1 - label_col]
    class_priors = F.lit([[total / sum(pair) for total in pair] for pair in totals])
    prior = class_priors[F.col("training")][label_col]
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / (class_count + other_count) / expected)
        ).otherwise(0.0)
        for count, expected in ((class_count, prior), (other_count, 1 - prior))
    )
    discriminative_codes = (
        counts.select("code", F.posexplode("counts").alias("training", "pair"))
        .withColumn("toxic", F.explode(F.lit([0, 1])))
        .filter(
            (class_count >= MIN_DOCUMENTS)
            & (class_count / prior >= MIN_LIFT * other_count / (1 - prior))
        )
        .select("training", "toxic", "code", log_likelihood_ratio.alias("evidence"))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    order_by = [F.desc("evidence"), "code"]
    top_codes = top_n_per_group(
        discriminative_codes, ["training", "toxic"], order_by, DICTIONARY_CODES, "rank"
    )
    code_rows = (
        top_codes.groupBy("training", "toxic")
        .agg(F.sort_array(F.collect_list("code")))
        .collect()
    )
    dictionaries = {
        (k, label): np.array(codes, "<i8").tobytes() for k, label, codes in code_rows
    }
    return [
        (dictionaries.get((k, 0), b""), dictionaries.get((k, 1), b"")) for k in splits
    ]


def _calibrate(
    sample: DataFrame, fold_dicts: list[CompressionDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the `min_saving` threshold and weights that best fit the held-out folds."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dicts):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                if len(held_out):
                    savings = dictionaries.savings(held_out["text"])
                    feature_sets = [
                        savings.evidence(threshold)
                        for threshold in MIN_SAVING_CANDIDATES
                    ]
                    yield held_out["toxic"], list(np.hstack(feature_sets))

    features_df = map_texts(
        sample, compute_features, "toxic int, evidence array<double>"
    )
    rows = sorted(features_df.groupBy("toxic", "evidence").count().collect())
    targets, all_features, counts = map(np.array, zip(*rows, strict=True))
    fits = {
        threshold: fit_logistic(features, targets, counts, _RIDGE_PENALTIES)
        for threshold, features in zip(
            MIN_SAVING_CANDIDATES, np.hsplit(all_features, len(MIN_SAVING_CANDIDATES))
        )
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][1])
    return best_threshold, tuple(fits[best_threshold][0].tolist())


def _split_into_windows(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return consecutive token windows, at least one per text, and each text's window offset."""
    tokens, text_offsets = _tokenize(texts)
    _, byte_offsets = to_byte_buffer(tokens)
    counts = np.maximum(-(-np.diff(text_offsets) // WINDOW_WORDS), 1)
    word_splits = (
        np.repeat(text_offsets[:-1], counts) + ranges(0, counts) * WINDOW_WORDS
    )
    base_offsets = np.repeat(
        byte_offsets[word_splits], np.diff(word_splits, append=len(tokens))
    )
    byte_splits = (
        np.flatnonzero(np.diff((byte_offsets[:-1] - base_offsets) // WINDOW_BYTES) > 0)
        + 1
    )
    starts = np.sort(np.concatenate([word_splits, byte_splits, [len(tokens)]]))
    offsets = lengths_to_offsets(counts) + np.searchsorted(byte_splits, text_offsets)
    return pa.ListArray.from_arrays(starts, tokens), offsets


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, split every `WORD_LETTERS` code points, and each text's token offset."""
    word_lists = split_words(texts)
    data, byte_offsets = to_byte_buffer(word_lists.flatten())
    long_words = np.flatnonzero(np.diff(byte_offsets) > WORD_LETTERS)
    char_offsets = ranges(byte_offsets[long_words], np.diff(byte_offsets)[long_words])
    char_offsets = char_offsets[data[char_offsets] & 0xC0 != 0x80]
    positions = ranges(
        0,
        np.diff(
            np.searchsorted(char_offsets, byte_offsets[long_words]),
            append=len(char_offsets),
        ),
    )
    splits = char_offsets[(positions % WORD_LETTERS == 0) & (positions > 0)]
    tokens = to_binary_array(
        data, np.insert(byte_offsets, np.searchsorted(byte_offsets, splits), splits)
    )
    offsets = list_offsets(word_lists)
    return tokens.view(pa.string()), offsets + np.searchsorted(
        splits, byte_offsets[offsets]
    )


def _windows_to_bytes(windows: pa.ListArray) -> pa.Array:
    return pc.binary_join(windows, " ").cast(pa.binary())


def _windows_to_codes(windows: pa.ListArray) -> np.ndarray:
    codes, offsets = _encode_words(windows)
    padded = np.zeros((len(windows), WINDOW_WORDS + _PADDING_WORDS, 2), codes.dtype)
    padded[np.arange(padded.shape[1]) < np.diff(offsets)[:, None]] = codes
    return padded


def _encode_words(word_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (stem, full word) hash codes of each lowercased word, and the list offsets."""

    def hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
        encoded_terms = terms.cast(pa.binary()).dictionary_encode()
        distinct_terms = encoded_terms.dictionary.to_numpy(zero_copy_only=False)
        digests = b"".join(
            [xxhash.xxh3_64_digest(term, seed) for term in distinct_terms]
        )
        return np.frombuffer(digests, "<i8")[encoded_terms.indices.to_numpy()]

    encoded_words = word_lists.flatten().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded_words.dictionary), _PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_LETTERS)
    code_pairs = np.column_stack(
        [hash_terms(stems, seed=1), hash_terms(normalized, seed=0)]
    )
    return code_pairs.take(encoded_words.indices.to_numpy(), axis=0), list_offsets(
        word_lists
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, window_log=17, hash_log=17, min_match=5
    )
    dictionary = zstandard.ZstdCompressionDict(content + bytes(16))
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
