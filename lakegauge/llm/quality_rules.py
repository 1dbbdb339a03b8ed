"""Quality rules based on text statistics and distance from per-language reference distributions.

Each text gets a histogram of character classes and a histogram of its language's most frequent
words. Low-quality text such as symbol noise, all-caps text or keyword lists has a high
Jensen-Shannon distance from the language's mean histograms. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.arrays import bind_once
from lakegauge.llm.corpus import (
    WHITE_SPACE,
    WORD,
    language_or_unknown,
    materialize,
    text_or_empty,
    words,
)
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.ordering import top_n_per_group

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# The most frequent classes come first, because each is counted after stripping the earlier ones.
# Characters that match none of them form one additional class.
CHARACTER_CLASSES = {
    "lower_case": r"\p{Ll}",
    "white_space": WHITE_SPACE,
    "upper_case": r"\p{Lu}",
    "punctuation": r".,;:!?'\"\p{Pd}\p{Ps}\p{Pe}\p{Pi}\p{Pf}",
    "other_letters": r"\p{L}\p{M}",
    "digits": r"\p{N}",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SHARE_SCALE = 1_000_000
_REFERENCE_COLUMNS = ("lang", "usual_classes", "usual_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Distances range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 32
    max_character_distance: float = 0.3
    max_word_distance: float = 0.35
    min_sample_characters: int = 200
    min_sample_words: int = 50
    prior_documents: int = 10


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `STATISTICS`, `base_failed`, `kept` and both distances for each row.

    `base_failed` flags texts that are too short (including null and empty ones) or too repetitive.
    Other texts are `kept` unless `character_distance` or `word_distance` exceeds its threshold. If
    a text is too short for a reliable histogram, that distance is null and does not reject it.
    Rows are evaluated individually, regardless of their ids, and a null language is its own group.
    Long texts are not split, so a few copies of a text's word array must fit in one task's memory.

    A reference distribution is the mean histogram of the language's documents that pass the base
    rules, with duplicates counted once. The character reference is smoothed towards the mean of
    all languages, with a weight of `prior_documents`, so that low-quality text cannot dominate the
    reference of a rare language.
    """
    texts_df = docs.select(
        "doc_id", language_or_unknown().alias("lang"), text_or_empty().alias("text")
    )
    common_words_df = materialize(
        common_words(texts_df, rules.common_words), "common-words"
    )
    stats_df = with_text_statistics(
        join_lookup(texts_df, common_words_df, ["lang"], ["doc_id"], "left")
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    histograms_df = _with_word_counts(stats_df, rules.common_words).select(
        "doc_id",
        "lang",
        *STATISTICS,
        base_failed.alias("base_failed"),
        "classes",
        "word_counts",
    )
    histograms_df = materialize(histograms_df, "histograms")
    references_df = materialize(
        _build_reference_distributions(
            histograms_df.filter(~F.col("base_failed")), rules
        ),
        "references",
    )

    distances_df = join_lookup(
        histograms_df, references_df, ["lang"], ["doc_id"], "left"
    ).withColumns(
        {
            "character_distance": _jensen_shannon_distance(
                "classes", "usual_classes", rules.min_sample_characters
            ),
            "word_distance": _jensen_shannon_distance(
                "word_counts", "usual_words", rules.min_sample_words
            ),
        }
    )
    passes_rules = (
        ~F.col("base_failed")
        & (F.zeroifnull("character_distance") <= rules.max_character_distance)
        & (F.zeroifnull("word_distance") <= rules.max_word_distance)
    )
    result_cols = (
        "base_failed",
        passes_rules.alias("kept"),
        "character_distance",
        "word_distance",
    )
    return distances_df.select("doc_id", *STATISTICS, *result_cols)


def common_words(texts_df: DataFrame, top_n: int) -> DataFrame:
    """Return each `lang` with its `common` words by descending count and their max byte length."""
    counts_df = texts_df.select("lang", F.explode(words(F.col("text"))).alias("word"))
    counts_df = counts_df.groupBy("lang", "word").count()
    top_words_df = top_n_per_group(
        counts_df, ["lang"], [F.desc("count"), "word"], top_n, "rank"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    max_bytes = F.max(F.octet_length("word"))
    return top_words_df.groupBy("lang").agg(
        ranked_words["word"].alias("common"), max_bytes.alias("longest_common")
    )


def with_text_statistics(texts_df: DataFrame) -> DataFrame:
    """Add the `STATISTICS`, `words` and character class counts (`classes`) for each `text`.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts the words covered by n-grams of `REPEAT_WINDOW` words that occur more than once.
    """
    df = texts_df.withColumns(
        {"rest": F.col("text"), "classes": F.array().cast("array<int>")}
    )
    for pattern in CHARACTER_CLASSES.values():
        df = df.withColumn("shorter", F.regexp_replace("rest", f"[{pattern}]+", ""))
        class_counts = F.array_append("classes", F.length("rest") - F.length("shorter"))
        df = df.withColumns({"classes": class_counts, "rest": F.col("shorter")})
    df = df.withColumns(
        {
            "classes": F.array_append("classes", F.length("rest")),
            "words": words(F.col("text")),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    whitespace_count = F.col("classes")[list(CHARACTER_CLASSES).index("white_space")]
    statistics = {
        "n_words": F.size("words"),
        "word_chars": F.length("text") - whitespace_count,
        "n_symbols": F.length("rest")
        - F.length(F.regexp_replace("rest", f"{SYMBOLS}+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size("repeated"),
    }
    stat_cols = {name: value.cast("long") for name, value in statistics.items()}
    return (
        _with_repeated_positions(df)
        .withColumns(stat_cols)
        .drop("rest", "shorter", "lines", "repeated")
    )


def _with_repeated_positions(df: DataFrame) -> DataFrame:
    """Add `repeated`, the positions of the words covered by duplicate n-grams.

    Sorting makes equal n-grams adjacent. Integers sort fastest, so each n-gram is first encoded as
    a hash with its position in the low bits. Only those that share a hash are then sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get("words", start + k) for k in range(REPEAT_WINDOW)]

    def encode_sort_key(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def decode_sort_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return F.array(*(ngram["start"] + k for k in range(REPEAT_WINDOW)))

    start_words = F.slice(
        "words", 1, F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = F.transform(
        _filter_adjacent_duplicates("keys", lambda key: F.shiftright(key, 32)),
        decode_sort_key,
    )
    duplicates = _filter_adjacent_duplicates(
        "suspects", lambda candidate: candidate["words"]
    )
    return (
        df.withColumn("keys", F.sort_array(F.transform(start_words, encode_sort_key)))
        .withColumn("suspects", F.sort_array(candidates))
        .withColumn(
            "repeated",
            F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions))),
        )
        .drop("keys", "suspects")
    )


def _filter_adjacent_duplicates(
    array_col: str, key: Callable[[Column], Column]
) -> Column:
    """Return the array elements that have the same key as an adjacent element."""
    return F.filter(
        array_col,
        lambda item, i: (key(item) == key(F.get(array_col, i - 1)))
        | (key(item) == key(F.get(array_col, i + 1))),
    )


def _with_word_counts(df: DataFrame, top_n: int) -> DataFrame:
    """Add `word_counts`: the count of each `common` word, followed by the count of all others."""
    short_words = F.filter(
        "words", lambda word: F.octet_length(word) <= F.col("longest_common")
    )
    ranks = F.transform(short_words, lambda word: F.array_position("common", word))
    # Add one sentinel per rank, so that after sorting, a rank's count is the distance from its
    # first position to that of the next rank, minus one.
    sentinel_ranks = F.sequence(F.lit(1).cast("long"), F.lit(top_n + 1))
    counts = F.transform(
        F.slice("starts", 1, top_n), lambda start, i: F.col("starts")[i + 1] - start - 1
    )
    other_count = F.col("n_words") - (F.size("ranks") - top_n - 1)
    return (
        df.withColumn(
            "ranks", F.sort_array(F.concat(F.array_remove(ranks, 0), sentinel_ranks))
        )
        .withColumn(
            "starts",
            F.transform(sentinel_ranks, lambda rank: F.array_position("ranks", rank)),
        )
        .withColumn("word_counts", F.array_append(counts, other_count))
    )


def _build_reference_distributions(
    histograms_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the reference distributions `usual_classes` and `usual_words` for each `lang`."""

    def sum_shares(counts_col: str, total_col: str, num_bins: int) -> Column:
        """Sum shares as integer parts per million, so the result is independent of row order."""
        shares = (
            F.floor(F.col(counts_col)[k] / F.col(total_col) * _SHARE_SCALE)
            for k in range(num_bins)
        )
        return F.array(*map(F.sum, shares))

    non_empty_df = histograms_df.filter(F.col("n_words") > 0)
    class_indices = range(len(CHARACTER_CLASSES) + 1)
    sums_df = (
        non_empty_df.select("lang", "classes", "word_counts", "n_words")
        .distinct()
        .withColumn("n_characters", _array_sum("classes"))
        .groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            sum_shares("classes", "n_characters", len(class_indices)).alias("classes"),
            sum_shares("word_counts", "n_words", rules.common_words + 1).alias("words"),
        )
    )
    sums_df = materialize(sums_df, "histogram-sums")
    means = (F.sum(F.col("classes")[k]) / F.sum("documents") for k in class_indices)
    pooled_shares = sums_df.select(*means).first()
    doc_count = F.col("documents")
    prior_weight = rules.prior_documents
    smoothed_shares = (
        (F.col("classes")[k] + prior_weight * prior_share)
        / (doc_count + prior_weight)
        / _SHARE_SCALE
        for k, prior_share in enumerate(
            _adjust_shares_for_script([share or 0.0 for share in pooled_shares])
        )
    )
    word_shares = F.transform(
        "words", lambda share_sum: share_sum / doc_count / _SHARE_SCALE
    )
    return sums_df.select("lang", F.array(*smoothed_shares), word_shares).toDF(
        *_REFERENCE_COLUMNS
    )


def _adjust_shares_for_script(pooled_shares: list[float]) -> list[Column | float]:
    """Redistribute the pooled letter shares to match the cased-to-caseless ratio in `classes`."""
    letter_indices = [
        list(CHARACTER_CLASSES).index(name) for name in ("lower_case", "other_letters")
    ]
    pooled_total, lang_total = (
        sum(shares[k] for k in letter_indices)
        for shares in (pooled_shares, F.col("classes"))
    )
    return [
        (
            F.coalesce(
                pooled_total * F.try_divide(F.col("classes")[k], lang_total),
                F.lit(share),
            )
            if k in letter_indices
            else share
        )
        for k, share in enumerate(pooled_shares)
    ]


def _jensen_shannon_distance(
    counts_col: str, reference_col: str, min_sample_size: int
) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a reference distribution.

    The divergence expected from sampling noise at this sample size is subtracted first, so that
    short texts are not penalised.
    """

    def divergence_term(observed: Column, expected: Column) -> Column:
        kl_terms = (
            F.when(
                share > 0, share * F.log2(2 * share / (observed + expected))
            ).otherwise(0.0)
            for share in (observed, expected)
        )
        return sum(kl_terms) / 2

    def compute_distance(total: Column) -> Column:
        terms = F.zip_with(
            counts_col,
            reference_col,
            lambda count, expected: divergence_term(count / total, expected),
        )
        sampling_bias = (F.size(counts_col) - 1) / (8 * math.log(2) * total)
        is_measurable = (total >= max(min_sample_size, 1)) & F.isnotnull(reference_col)
        return F.when(
            is_measurable,
            F.sqrt(F.greatest(_array_sum(terms) - sampling_bias, F.lit(0.0))),
        )

    return bind_once(_array_sum(counts_col), compute_distance)


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
