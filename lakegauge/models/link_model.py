"""Learn from steward reviews to distinguish real foreign keys from coincidental value overlap."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.numbers import share
from lakegauge.functions.values import is_integer, is_alphabetic, is_number
from lakegauge.lake import COLUMN_KEY, Lake
from lakegauge.models.features import (
    column_features,
    feature_vector,
    repartition_deterministically,
    with_review_labels,
    tokenize_name,
)
from lakegauge.operators.foreign_keys import LINK, directed_overlaps
from lakegauge.operators.value_classes import ValueClasses
from lakegauge.toolkit.ordering import with_running_total
from lakegauge.toolkit.scratch import materialize

_LINK_SIDES = ("child", "parent")


def examples(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Return all ordered column pairs sharing a value, with `features` and any `reviewed_link`."""
    value = F.col("value")
    metrics = {
        "length": F.length(value),
        "integers": is_integer(value),
        "numbers": is_number(value),
        "letters": is_alphabetic(value),
        "punctuated": value.rlike(r"\S[ :/@.]\S|\A[0-9]{4}-"),
    }
    profile_cols = [*metrics, "null_share", "distinct_share", "column_no"]
    value_counts = materialize(lake.value_counts(), "value-counts")
    profiles = column_features(lake, metrics, value_counts).select(
        *COLUMN_KEY,
        *profile_cols,
        _stem_words("column_name").alias("stems"),
        _stem_words("table_name").alias("table_stems"),
    )
    profiles = materialize(profiles, "columns")

    pairs = directed_overlaps(ValueClasses.of(lake, value_counts))
    for side in _LINK_SIDES:
        join_keys = ["schema_name", f"{side}_table", f"{side}_column"]
        prefixed_cols = (
            f"{side}_{name}" for name in profiles.columns[len(join_keys) :]
        )
        pairs = pairs.join(profiles.toDF(*join_keys, *prefixed_cols), join_keys)

    features = feature_vector(
        [
            *(
                f"{side}_{name}"
                for side in _LINK_SIDES
                for name in (*profile_cols, "values")
            ),
            *(share("shared_values", f"{side}_values") for side in _LINK_SIDES),
            *(share(f"matched_{side}_rows", f"{side}_rows") for side in _LINK_SIDES),
            share("child_values", "parent_values"),
            share("child_rows", "parent_rows"),
            _jaccard_similarity("child_stems", "parent_stems"),
            _jaccard_similarity("child_stems", "parent_table_stems"),
            _jaccard_similarity("parent_stems", "parent_table_stems"),
            _jaccard_similarity("child_stems", "child_table_stems"),
            _jaccard_similarity("child_table_stems", "parent_table_stems"),
            *(F.size(f"{side}_table_stems") for side in _LINK_SIDES),
        ]
    )
    return with_review_labels(
        pairs.select(*LINK, features), reviews, LINK, "is_link", "reviewed_link"
    )


def train(pairs: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit a random forest on the `train` split of `examples`; an empty split gives an empty model."""
    train_df = pairs.filter(F.col("split_name") == "train")
    row_count = train_df.count()
    if row_count == 0:
        return PipelineModel([])
    labelled_df = train_df.withColumn("label", F.col("reviewed_link").cast("double"))
    forest = RandomForestRegressor(numTrees=40, maxDepth=7, seed=seed)
    return Pipeline(stages=[forest]).fit(
        repartition_deterministically(labelled_df, LINK, row_count)
    )


def predict(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Predict a `link_score` in [0, 1] for each row of `examples`; an empty model returns 0.5."""
    score = F.least("prediction", F.lit(1.0)) if model.stages else F.lit(0.5)
    return model.transform(pairs).select(
        *LINK, "split_name", "reviewed_link", score.alias("link_score")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the ROC `auc` on the `test` split.

    This is the probability that a true link scores above a false one, with ties counted as half.
    """
    is_link = F.col("reviewed_link")
    counts_by_score = (
        predictions.filter(F.col("split_name") == "test")
        .groupBy("link_score")
        .agg(F.count_if(is_link).alias("links"), F.count_if(~is_link).alias("others"))
    )
    ranked_df = with_running_total(
        counts_by_score, [], ["link_score"], F.col("others"), "outscored"
    )
    u_statistic = F.sum(F.col("links") * (F.col("outscored") + F.col("others") / 2))
    return ranked_df.select(
        F.zeroifnull(F.sum("links")).alias("true_pairs"),
        F.zeroifnull(F.sum("others")).alias("false_pairs"),
        F.try_divide(u_statistic, F.sum("links") * F.sum("others")).alias("auc"),
    )


def _stem_words(name: str) -> Column:
    """Tokenize a name and strip each word's plural "s", so that `account_id` matches `accounts`."""
    return F.transform(
        tokenize_name(name), lambda word: F.regexp_replace(word, r"s\z", "")
    )


def _jaccard_similarity(first: str, second: str) -> Column:
    return share(
        F.size(F.array_intersect(first, second)), F.size(F.array_union(first, second))
    )
