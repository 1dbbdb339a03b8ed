"""Detect PII in text using weak supervision and built-in Spark functions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on them.
Expectation-maximisation estimates each labeler's reliability per PII kind from vote agreement
across the corpus. The resulting soft labels train the final classifier. No text is shuffled.
"""

import itertools
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.arrays import bind_once, prefix_scan
from lakegauge.llm.corpus import materialize, text_or_empty
from lakegauge.llm.pii_labelers import PII_KINDS
from lakegauge.llm.spans import redact
from lakegauge.llm.weak_supervision import estimate_reliabilities, fit_classifier

# Labeler names and the initial reliabilities used for expectation-maximisation.
LABELERS = {"format": 0.9, "boundary": 0.8, "gazetteer": 0.75, "context": 0.8}
MIN_PROBABILITY = 0.6
CONTEXT_CHARACTERS = 40
PLACEHOLDER = "[PERSONAL]"

_LENGTH_CLASSES, _WORD_BUCKETS = 6, 32
# Feature patterns for a candidate's suffix (family name or common noun) and its right context.
_SUFFIX_PATTERNS = (
    "(?:son|sen|ez|ova?|ski|mann|elli|escu)$",
    "(?:tion|ment|ing|ity|ice|ness|ies|ure)$",
)
_RIGHT_CONTEXT_PATTERNS = (r"^(?:['’]s\b|,)", r"^ \p{Ll}")
_FEATURE_SIZES = (
    1,
    _LENGTH_CLASSES,
    _WORD_BUCKETS,
    len(_SUFFIX_PATTERNS) + 1,
    len(_RIGHT_CONTEXT_PATTERNS) + 1,
)
_NUM_FEATURES = sum(_FEATURE_SIZES)


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities, vote weights and feature weights for each of the `PII_KINDS`."""

    reliabilities: dict[str, dict[str, float]]
    vote_weights: list[list[list[float]]]
    trait_weights: list[list[float]]

    def accepted(
        self, candidate_spans: Column, min_probability: float = MIN_PROBABILITY
    ) -> Column:
        """Return all `certain` spans, plus those reaching `min_probability` that start outside them."""

        def score_candidate(candidate: Column) -> Column:
            return F.struct(
                F.lit([kind.name for kind in PII_KINDS])[candidate["kind_no"]].alias(
                    "kind"
                ),
                *(
                    candidate[field].alias(field)
                    for field in ("start", "end", "certain")
                ),
                self._probability(candidate).alias("probability"),
            )

        def filter_spans(spans: Column) -> Column:
            certain_ends = F.transform(
                spans, lambda span: span["end"] * span["certain"].cast("int")
            )
            return bind_once(
                prefix_scan(certain_ends, F.greatest),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: span["certain"]
                    | (
                        (span["probability"] >= min_probability)
                        & (span["start"] >= max_ends[i])
                    ),
                ),
            )

        return bind_once(F.transform(candidate_spans, score_candidate), filter_spans)

    def _probability(self, candidate: Column) -> Column:
        vote_weights = F.lit(self.vote_weights)[candidate["kind_no"]]
        feature_weights = F.lit(self.trait_weights)[candidate["kind_no"]]
        terms = F.concat(
            F.transform(
                candidate["votes"],
                lambda vote, labeler_idx: vote_weights[labeler_idx][vote + 1],
            ),
            F.transform(
                candidate["traits"], lambda feature_idx: feature_weights[feature_idx]
            ),
        )
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def find_personal_data(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return `doc_id` and the PII `spans` of each row, using a classifier trained on all of `docs`.

    Each span has `kind`, `start`, `end`, the classifier's `probability`, and a `certain` flag for
    well-formed email addresses, IP addresses, card numbers and international phone numbers, which
    are always kept. Spans are sorted by start, then in `PII_KINDS` order. Null or empty text has
    no spans. Rows are scanned individually, regardless of their ids. Long texts are not split, so
    a task needs memory of a few times the text size.
    """
    candidates_df = materialize(
        docs.select("doc_id", candidates(text_or_empty()).alias("candidates")), "pii"
    )
    spans = train_classifier(candidates_df).accepted(
        F.col("candidates"), min_probability
    )
    return candidates_df.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace PII in `text` with `placeholder`, preserving all rows, columns and null texts."""
    candidate_spans = candidates(text_or_empty())
    spans = train_classifier(docs.select(candidate_spans.alias("candidates"))).accepted(
        candidate_spans
    )
    return docs.withColumn("text", redact(F.col("text"), spans, placeholder))


def train_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Train a span classifier on the `candidates` column.

    Only the counts of distinct vote and feature combinations are collected to the driver: at most
    190,000 rows per kind.
    """
    grouped = candidates_df.select(F.inline("candidates")).groupBy(
        "kind_no", "certain", "votes", "traits"
    )
    combinations = sorted(grouped.count().collect())
    initial_reliabilities = np.array(list(LABELERS.values()))
    reliabilities = {}
    vote_weights = []
    feature_weights = []
    for kind_idx, kind in enumerate(PII_KINDS):
        rows = [row for row in combinations if row.kind_no == kind_idx]
        votes = np.reshape([row.votes for row in rows], (-1, len(LABELERS)))
        feature_vectors = [
            np.bincount(row.traits, minlength=_NUM_FEATURES) for row in rows
        ]
        features = np.reshape(feature_vectors, (-1, _NUM_FEATURES))
        is_certain = np.array([row.certain for row in rows], bool)
        counts = np.array([row["count"] for row in rows], float)
        kind_reliabilities, soft_labels = estimate_reliabilities(
            votes, is_certain, counts, initial_reliabilities
        )
        kind_vote_weights, kind_feature_weights = fit_classifier(
            votes, features, soft_labels, counts
        )
        reliabilities[kind.name] = dict(
            zip(LABELERS, kind_reliabilities.tolist(), strict=True)
        )
        vote_weights.append(kind_vote_weights.tolist())
        feature_weights.append(kind_feature_weights.tolist())
    return SpanClassifier(reliabilities, vote_weights, feature_weights)


def candidates(text: Column) -> Column:
    """Return candidate spans of all kinds, sorted by start, with `votes` and features (`traits`)."""
    prefilters = sorted({kind.clue for kind in PII_KINDS})

    def extract_all_kinds(prefilter_matches: Column) -> Column:
        per_kind = (
            F.when(
                prefilter_matches[prefilters.index(kind.clue)],
                _extract_candidates(kind_idx, text),
            )
            for kind_idx, kind in enumerate(PII_KINDS)
        )
        return F.sort_array(F.flatten(F.array_compact(F.array(*per_kind))))

    return bind_once(F.array(*map(text.rlike, prefilters)), extract_all_kinds)


def _extract_candidates(kind_idx: int, text: Column) -> Column:
    """Extract one kind's candidates, deriving offsets and context from the gaps between matches."""
    kind = PII_KINDS[kind_idx]

    def build_candidate(match: Column) -> Column:
        value, before, after, end = (
            match[field] for field in ("value", "before", "after", "end")
        )
        votes = kind.votes(value, before, after)
        signed_votes = (
            F.zeroifnull(2 * votes[labeler].cast("int") - 1) for labeler in LABELERS
        )
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(kind_idx).alias("kind_no"),
            end.alias("end"),
            (votes["format"] if kind.certain else F.lit(False)).alias("certain"),
            F.array(*signed_votes).alias("votes"),
            _extract_features(value, before, after).alias("traits"),
        )

    def locate_matches(gaps: Column, values: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                values[i].alias("value"),
                F.substr(gaps[i], F.lit(-CONTEXT_CHARACTERS)).alias("before"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARACTERS).alias("after"),
                end.alias("end"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def extract_matches(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        return F.when(
            F.size(gaps) > 1,
            bind_once(values, lambda matches: locate_matches(gaps, matches)),
        )

    return F.transform(
        bind_once(F.split(text, kind.pattern), extract_matches), build_candidate
    )


def _extract_features(value: Column, before: Column, after: Column) -> Column:
    """Return feature indices for the intercept, length, previous word, suffix and right context."""

    def first_match_index(text: Column, patterns: tuple[str, ...]) -> Column:
        matches = (F.when(text.rlike(pattern), i) for i, pattern in enumerate(patterns))
        return F.coalesce(*matches, F.lit(len(patterns)))

    length_bucket = F.least(
        F.log2(F.length(value)).cast("int"), F.lit(_LENGTH_CLASSES - 1)
    )
    previous_word = F.lower(F.regexp_extract(before, r"(\p{L}++)\P{L}*+\z", 1))
    word_bucket = F.pmod(F.hash(previous_word), F.lit(_WORD_BUCKETS))
    indices = [
        F.lit(0),
        length_bucket,
        word_bucket,
        first_match_index(value, _SUFFIX_PATTERNS),
        first_match_index(after, _RIGHT_CONTEXT_PATTERNS),
    ]
    return F.array(
        *map(operator.add, indices, itertools.accumulate(_FEATURE_SIZES, initial=0))
    )
