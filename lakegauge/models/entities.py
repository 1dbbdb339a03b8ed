"""Named entity recognition (NER) for persons, places and organizations in free text.

The tagger is trained on cells annotated by data stewards. It is a maximum-entropy Markov model:
each token's tag depends on its spelling, the surrounding words and the previous tag, and each cell
is decoded as one sequence. This lets it handle any letter case and generalize to unseen names.

A cell that contains only a name has no surrounding words, so its column provides the context: the
entity type that the reviews associate with the column's other short phrases. Column names are not
used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.numbers import share
from lakegauge.functions.values import is_present
from lakegauge.lake import COLUMN_KEY
from lakegauge.models import name_paths, softmax
from lakegauge.models.name_tokens import (
    has_word,
    is_short_phrase,
    is_word,
    is_name_connector,
    token_start,
    terms,
    explode_tokens,
    tokenize_cells,
)
from lakegauge.operators.pii import NO_LABEL
from lakegauge.toolkit.joins import join_lookup, join_sparse
from lakegauge.toolkit.measured import materialize_lookup
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import SPLITS_PER_CORE, spread

ENTITY_TYPES = ("PERSON", "PLACE", "ORGANIZATION")
ENTITY_COUNT_COLUMNS = tuple(
    f"{entity_type.lower()}_cells" for entity_type in ENTITY_TYPES
)
# Maximum vocabulary size and minimum word frequency in the reviewed cells. Context features map
# all out-of-vocabulary words to the same unknown token.
KNOWN_WORDS, MIN_WORD_USES = 2000, 6

_NUM_TAGS = 1 + 2 * len(ENTITY_TYPES)
_NUM_FEATURES = softmax.NUM_FEATURES
_FORBIDDEN_TRANSITION_SCORE = -1000.0
_LEXICON_COLUMNS = ("word", "kind", "uses")
_ITERATIONS, _RIDGE = 50, 1e-5
_DROPOUT_ONE_IN = 4
_NUM_LEADING_WORDS = 24
# A column's unknown words vote as non-entities; this many carry the weight of one known word.
_UNKNOWN_WORDS_PER_VOTE = 200

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(name_paths)


def get_reviewed_cells(cells: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the cells that have a valid review, with the latest one's annotations as `marks`.

    `cells` must have `cell_id` and `value`. A review is valid if it has a decision and each
    annotation has one of the `ENTITY_TYPES` and matches the cell text at its recorded offset. The
    match can fail if the text has changed since the review.
    """

    def is_valid_span(span: Column) -> Column:
        name, start = span["name_text"], span["start_pos"]
        matches_text = (start >= 0) & (
            F.substr("value", start + 1, F.length(name)) == name
        )
        return F.coalesce(
            matches_text & (name != "") & span["name_kind"].isin(*ENTITY_TYPES),
            F.lit(False),
        )

    valid_review_id = F.when(
        F.forall("marked_names", is_valid_span), F.col("review_id")
    )
    return (
        cells.filter(is_present(F.col("value")))
        .join(reviews, "cell_id")
        .groupBy(*cells.columns)
        .agg(F.max_by("marked_names", valid_review_id).alias("marks"))
        .dropna(subset="marks")
    )


@dataclass(frozen=True)
class EntityTagger:
    """A trained entity tagger. It predicts no entities if its training data had none.

    Attributes:
        lexicon: Each reviewed `word` with its most frequent entity type, if any, as `kind`.
        weights: Per-tag log-odds, with a row per hashed feature followed by a row per previous tag.
    """

    known_words: list[str]
    lexicon: DataFrame
    weights: np.ndarray

    @classmethod
    def train(cls, reviewed_cells: DataFrame, cells: DataFrame) -> EntityTagger:
        """Train on the full output of `get_reviewed_cells`; `cells` come from the same columns."""
        texts = spread(
            materialize(
                reviewed_cells.select(*COLUMN_KEY, "value", "marks"), "reviews"
            ),
            "value",
        )
        tokens = tokenize_cells(texts).select(
            F.inline(F.arrays_zip("words", _gold_tags()))
        )
        lexicon = materialize(_build_lexicon(tokens.toDF("word", "tag")), "lexicon")
        frequent_words = lexicon.filter(F.col("uses") >= MIN_WORD_USES).orderBy(
            F.desc("uses"), "word"
        )
        frequent_words = frequent_words.take(KNOWN_WORDS)
        known_words = [row.word for row in frequent_words]
        leading_words = [
            row.word
            for row in frequent_words
            if row.kind == NO_LABEL and row.word.isalpha()
        ]

        examples = _with_column_entity_type(texts, cells, lexicon).select(
            "value", "marks", "column_kind"
        )
        examples = examples.union(
            _build_standalone_examples(
                texts, lexicon, leading_words[:_NUM_LEADING_WORDS]
            )
        ).distinct()
        is_mixed_case_text = F.col("value").rlike(r"\p{Lu}\p{Ll}") & ~is_short_phrase(
            F.col("value")
        )
        needs_dropout_copy = is_mixed_case_text & (
            F.hash("value") % _DROPOUT_ONE_IN == 0
        )
        dropout_flags = F.array_distinct(F.array(F.lit(False), needs_dropout_copy))
        examples = examples.withColumn("is_blurred", F.explode(dropout_flags))
        examples = spread(materialize(examples, "examples"), "value")
        labelled_df = tokenize_cells(examples).withColumn("tags", _gold_tags())
        return cls(
            known_words,
            lexicon,
            _fit_weights(explode_tokens(labelled_df, known_words, F.col("is_blurred"))),
        )

    def save(self, path: str) -> None:
        """Save the tagger to a new directory."""
        self.lexicon.write.parquet(f"{path}/lexicon")
        columns = {"known_words": [self.known_words], "weights": [self.weights.ravel()]}
        schema = "known_words array<string>, weights array<float>"
        model_df = self.lexicon.sparkSession.createDataFrame(pa.table(columns), schema)
        model_df.write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EntityTagger:
        """Load the tagger saved at `path`."""
        known_words, weights = (
            column[0].values
            for column in spark.read.parquet(f"{path}/weights").toArrow()
        )
        lexicon = spark.read.parquet(f"{path}/lexicon")
        return cls(
            known_words.to_pylist(), lexicon, weights.to_numpy().reshape(-1, _NUM_TAGS)
        )

    def tag(self, cells: DataFrame) -> DataFrame:
        """Return the cells that contain an entity, with `tags` in place of `value`.

        `cells` must have the `COLUMN_KEY` columns and `value`. Each tag has a `start_pos`,
        `name_text` and `name_kind`. Tags are sorted by position and never overlap.
        """
        weights, transitions = np.split(self.weights, [_NUM_FEATURES])

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in name_paths.rebatch_by_cell(batches):
                yield name_paths.viterbi_decode(batch, weights, transitions)

        def span_to_tag(span: Column) -> Column:
            start, end = span["start"], span["end"]
            return F.struct(
                start.alias("start_pos"),
                F.substr("cell.value", start + 1, end - start).alias("name_text"),
                F.lit(list(ENTITY_TYPES))[span["kind"]].alias("name_kind"),
            )

        value, pos = F.col("value"), F.col("at")
        # Most cells in a lake are numbers, dates and codes. Filter early so they are read only once.
        text_cells = materialize(
            cells.filter(is_short_phrase(value) | has_word(value)), "texts"
        )
        text_cells = text_cells.withColumn("_text", F.struct(*COLUMN_KEY, "value"))
        # Identical values in a column get identical tags, so deduplicate before decoding.
        text_counts = materialize(text_cells.groupBy("_text").count(), "texts")
        num_partitions = (
            SPLITS_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism
        )
        texts = text_counts.select("_text.*").repartition(
            num_partitions, *COLUMN_KEY, "value"
        )
        texts = _with_column_entity_type(
            texts.filter(has_word(value)), texts, self.lexicon
        )
        non_word_role = F.when(is_name_connector(pos), name_paths.JOINT).otherwise(
            name_paths.NO_PART
        )
        tokens = explode_tokens(
            tokenize_cells(texts), self.known_words, is_blurred=F.lit(False)
        ).select(
            F.when(pos == 0, F.struct(*COLUMN_KEY, "value")).alias("cell"),
            _hash_terms(*terms()),
            F.when(is_word(pos), name_paths.ANY_PART)
            .otherwise(non_word_role)
            .alias("role"),
            F.length(F.get("tokens", pos)).alias("length"),
            F.length(F.get("spaced", pos)).alias("width"),
        )
        spans_placeholder = F.lit(None).cast(
            "array<struct<start: int, end: int, kind: int>>"
        )
        decoded_df = tokens.mapInArrow(
            decode, tokens.select("cell", spans_placeholder.alias("names")).schema
        )
        tags = decoded_df.select("cell", F.transform("names", span_to_tag)).toDF(
            "_text", "_tags"
        )
        passthrough_cols = cells.drop("value").columns
        tagged_cells = join_sparse(
            text_cells,
            materialize_lookup(tags, "tags"),
            ["_text"],
            passthrough_cols,
            text_counts,
        )
        return tagged_cells.select(*passthrough_cols, F.col("_tags").alias("tags"))


def evaluate(tagged_cells: DataFrame, reviewed_cells: DataFrame) -> DataFrame:
    """Compute precision and recall per entity type on `reviewed_cells`.

    A prediction is correct only if its offset, text and type all match an annotation.
    """
    join_keys = ["cell_id", "start_pos", "name_text", "name_kind"]
    predicted_df = tagged_cells.join(reviewed_cells, "cell_id", "left_semi")
    predicted_df = predicted_df.select(
        "cell_id", F.inline("tags"), F.lit(True).alias("found")
    )
    gold_df = reviewed_cells.select(
        "cell_id", F.inline("marks"), F.lit(True).alias("marked")
    ).distinct()
    true_positives = F.count_if(F.col("found") & F.col("marked"))
    return (
        predicted_df.join(gold_df, join_keys, "full")
        .groupBy("name_kind")
        .agg(
            F.count("marked").alias("marked_names"),
            share(true_positives, F.count("found")).alias("precision"),
            share(true_positives, F.count("marked")).alias("recall"),
        )
    )


def label_from_tags(
    cells: DataFrame,
    tagged_cells: DataFrame,
    group_cols: list[str] = COLUMN_KEY,
    min_percent: int = 20,
    counted: str | None = None,
) -> DataFrame:
    """Count each group's `present_cells` and its cells per entity type (`ENTITY_COUNT_COLUMNS`).

    The most frequent type becomes the `entity_label` if at least `min_percent` of the cells contain
    it; ties follow the order of `ENTITY_TYPES`. For pre-aggregated `cells` without a `value`,
    `counted` names the column that holds the number of present cells.
    """
    type_flags = (
        F.array_contains("tags.name_kind", entity_type) for entity_type in ENTITY_TYPES
    )
    present_count = F.col(counted) if counted else F.isnotnull("value").cast("long")
    present_df = cells.select(*group_cols, present_count.alias("present_cells"))
    combined_df = present_df.unionByName(
        tagged_cells.select(*group_cols, *type_flags).toDF(
            *group_cols, *ENTITY_COUNT_COLUMNS
        ),
        True,
    )
    counts = [F.zeroifnull(F.sum("present_cells")).alias("present_cells")]
    counts += [F.count_if(name).alias(name) for name in ENTITY_COUNT_COLUMNS]
    max_count = F.greatest(*ENTITY_COUNT_COLUMNS)
    top_type = F.coalesce(
        *(
            F.when(F.col(name) == max_count, entity_type)
            for name, entity_type in zip(ENTITY_COUNT_COLUMNS, ENTITY_TYPES)
        )
    )
    meets_threshold = (max_count > 0) & (
        100 * max_count >= min_percent * F.col("present_cells")
    )
    label = F.when(meets_threshold, top_type).otherwise(NO_LABEL)
    return (
        combined_df.groupBy(*group_cols).agg(*counts).withColumn("entity_label", label)
    )


def _gold_tags() -> Column:
    """Derive each token's BIO tag from the annotated spans in `marks`."""

    def tag_token(_: Column, pos: Column) -> Column:
        def contains_token(span: Column) -> Column:
            return (token_start(pos) - span["start_pos"]).between(
                0, F.length(span["name_text"]) - 1
            )

        def encode_tag(span: Column) -> Column:
            inside_tag = 2 * F.array_position(
                F.lit(list(ENTITY_TYPES)), span["name_kind"]
            )
            return (
                inside_tag - (token_start(pos) == span["start_pos"]).cast("int")
            ).cast("int")

        return F.zeroifnull(
            F.get(F.transform(F.filter("marks", contains_token), encode_tag), 0)
        )

    return F.transform("words", tag_token)


def _build_lexicon(tokens: DataFrame) -> DataFrame:
    entity_type = F.lit([NO_LABEL, *ENTITY_TYPES])[
        F.shiftright(F.col("tag") + 1, 1)
    ].alias("kind")
    counts = tokens.groupBy("word", entity_type).count().groupBy("word")
    return counts.agg(F.max(F.struct("count", "kind"))["kind"], F.sum("count")).toDF(
        *_LEXICON_COLUMNS
    )


def _with_column_entity_type(
    texts: DataFrame, cells: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Add `column_kind` to the short phrases in `texts`.

    It is the majority entity type among the distinct words of the column's short-phrase `cells`.
    """
    short_phrases = tokenize_cells(
        cells.filter(is_short_phrase(F.col("value")))
        .select(*COLUMN_KEY, "value")
        .distinct()
    )
    words = short_phrases.select(*COLUMN_KEY, F.explode_outer("words").alias("word"))
    words = materialize(words.filter(F.length("word") > 1).distinct(), "column-words")
    votes = [F.count_if(F.col("kind") == entity_type) for entity_type in ENTITY_TYPES]
    total_votes = (
        F.count("kind") + 1 + F.count_if(F.isnull("kind")) / _UNKNOWN_WORDS_PER_VOTE
    )
    majority_type = F.coalesce(
        *(
            F.when(2 * count > total_votes, entity_type)
            for count, entity_type in zip(votes, ENTITY_TYPES)
        )
    )
    word_types = join_lookup(words, lexicon, ["word"], COLUMN_KEY, "left")
    column_kinds = (
        word_types.groupBy(*COLUMN_KEY).agg(majority_type.alias("column_kind")).dropna()
    )
    column_kinds = materialize_lookup(column_kinds, "kinds")
    salt_cols = [name for name in texts.columns if name not in COLUMN_KEY]
    column_kind = F.when(is_short_phrase(F.col("value")), F.col("column_kind"))
    return join_lookup(texts, column_kinds, COLUMN_KEY, salt_cols, "left").withColumn(
        "column_kind", column_kind
    )


def _build_standalone_examples(
    texts: DataFrame, lexicon: DataFrame, leading_words: list[str]
) -> DataFrame:
    """Generate synthetic training examples for cells with no surrounding context.

    Annotated names, and the individual words of person names, are positive examples in a column of
    their entity type. Capitalized multi-word names are positive in any column, unless only the
    first word is capitalized, as in an ordinary sentence. Non-entity words are negative examples in
    any letter case, either alone or after one of the frequent `leading_words`.
    """
    name = F.col("name_text")
    entity_type = F.col("name_kind")
    name_parts = F.when(
        entity_type == "PERSON", F.regexp_extract_all(name, F.lit(r"(\S{3,})"))
    )
    name_variants = F.explode(F.array_append(F.coalesce(name_parts, F.array()), name))
    names = texts.select(F.inline("marks")).withColumn("name_text", name_variants)
    span = F.struct(F.lit(0).alias("start_pos"), name, entity_type)
    column_kinds = F.array(entity_type, F.when(~name.rlike(r" \P{Ll}"), entity_type))

    sentence_case = F.concat(F.left(name, F.lit(1)), F.lower(F.substr(name, F.lit(2))))
    case_variants = F.array(
        F.lower(name), sentence_case, F.concat_ws(" ", sentence_case, F.lower(name))
    )
    full_names = names.filter(
        (entity_type == "PERSON") & name.rlike(r"\A\p{Lu}\p{Ll}+ \p{Lu}")
    )
    leading_word = F.lit([*leading_words, ""])[
        F.pmod(F.hash("word"), F.lit(len(leading_words) + 1))
    ]
    phrases = F.array(
        "word",
        F.initcap("word"),
        F.upper("word"),
        F.concat_ws(" ", leading_word, "word"),
    )
    negative_texts = lexicon.filter(F.col("kind") == NO_LABEL).select(
        F.explode(phrases).alias("value")
    )
    negative_texts = negative_texts.union(
        full_names.select(case_variants[F.pmod(F.hash(name), F.size(case_variants))])
    )
    negative_examples = negative_texts.select("value", F.array(), F.lit(None))
    return names.select(name, F.array(span), F.explode(column_kinds)).union(
        negative_examples
    )


def _fit_weights(tokens: DataFrame) -> np.ndarray:
    """Fit weights that predict each token's tag from its `terms` and the previous tag.

    The bias is folded into the transition weights.
    """
    tag, prev_tag = (F.get("tags", F.col("at") - lag) for lag in (0, 1))
    examples = tokens.select(
        _hash_terms(*terms(), F.zeroifnull(prev_tag)), tag.alias("label")
    )
    coefficients, intercepts = softmax.fit(examples, _ITERATIONS, _RIDGE)
    weights = np.zeros((_NUM_FEATURES, _NUM_TAGS), np.float32)
    bias = np.full(_NUM_TAGS, _FORBIDDEN_TRANSITION_SCORE)
    bias[name_paths.OUTSIDE_TAG] = 0
    if len(intercepts) > 1:
        weights[:, : len(intercepts)] = coefficients
        bias[: len(intercepts)] = np.minimum(intercepts, -_FORBIDDEN_TRANSITION_SCORE)
    transitions = (
        weights[[_make_hashing_tf().indexOf(tag) for tag in range(_NUM_TAGS)]] + bias
    )
    return np.vstack([weights, transitions], dtype=np.float32)


def _hash_terms(*term_cols: Column) -> Column:
    """Hash terms so that the low bits match the feature indices from `_make_hashing_tf`."""
    return F.array(*map(F.hash, term_cols)).alias("features")


def _make_hashing_tf() -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES)
