"""Learn from steward labels to detect PII columns, even when their names are uninformative."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, Lake
from lakegauge.models.features import (
    column_features,
    feature_vector,
    repartition_deterministically,
    with_review_labels,
    tokenize_name,
)
from lakegauge.operators.pii import NO_LABEL

NAME_BUCKETS = 128

_DATE_PATTERN = (
    r"(?:[0-9]{2}[-/.][0-9]{2}[-/.])?((?:19|20)[0-9]{2})(?:[-/.]?[0-9]{2}){0,2}"
)

# Full-match patterns for value shapes, grouped by the value's first character. Each value takes the
# first shape it matches, and the fraction of a column's rows with each shape becomes a feature.
NUMERIC_SHAPES = {
    "one_or_two": "[12]",
    "day": rf"(?=.{{8}}){_DATE_PATTERN}",
    "short_number": r"-?[0-9]{1,9}(?:\.[0-9]++)?",
    "ip_address": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "clock": r".*[0-9]{2}:[0-9]{2}.*",
    "dialable_digits": r"[0-9]{10,15}",
    "dialable_groups": r"\+?(?:[ ().-]{0,2}[0-9]){7,15}",
}
WORD_SHAPES = {
    "gender_code": "(?i)[fmxud]|male|female|other|mr|mrs|ms|mx",
    "yes_or_no": "(?i)true|false|yes|no|y|n",
    "code": r"[A-Z]++-?[0-9]*+",
    "email": r"[^@ ]++@[^@ ]++",
    "lower_case_words": r"\p{Ll}[\p{Ll} ,.]*+",
    "capitalized_word": r"\p{Lu}[\p{L}\p{M}'-]++",
    "capitalized_words": r"\p{Lu}[\p{L}\p{M}'-]*+(?: \p{Lu}[\p{L}\p{M}'-]*+)++",
    "caseless_script": r"[\p{Lo}\p{Lm} ]++",
}


def examples(lake: Lake, reviews: DataFrame) -> DataFrame:
    """Return every column with its `features`, `split_name` and any `reviewed_label`."""
    value, shape = F.col("value"), F.col("shape")
    matched_shape = F.when(
        value < "A", _first_matching_shape(NUMERIC_SHAPES)
    ).otherwise(_first_matching_shape(WORD_SHAPES))
    metrics = {name: shape.eqNullSafe(name) for name in (*NUMERIC_SHAPES, *WORD_SHAPES)}
    metrics["length"] = F.length(value)
    year = F.when(shape == "day", F.regexp_extract(value, _DATE_PATTERN, 1))
    value_counts = lake.value_counts().withColumn("shape", matched_shape)
    profiles = column_features(lake, {**metrics, "year": year}, value_counts)

    hashing_tf = HashingTF(
        numFeatures=NAME_BUCKETS, inputCol="words", outputCol="hashed_words"
    )
    mean_year = F.zeroifnull(F.try_divide("year", "day"))
    features = feature_vector(
        [*metrics, mean_year, "null_share", "distinct_share", "distinct_values"],
        vector_to_array("hashed_words"),
    )
    hashed_df = hashing_tf.transform(
        profiles.withColumn("words", tokenize_name("column_name"))
    )
    features_df = hashed_df.select(*COLUMN_KEY, features)
    return with_review_labels(
        features_df, reviews, COLUMN_KEY, "pii_label", "reviewed_label"
    )


def train(columns: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit a random forest on the `train` split of `examples`; an empty split gives an empty model."""
    train_df = columns.filter(F.col("split_name") == "train")
    row_count = train_df.count()
    if row_count == 0:
        return PipelineModel([])
    indexer = StringIndexer(
        inputCol="reviewed_label",
        outputCol="label",
        stringOrderType="alphabetAsc",
        # Adds an extra class, which the forest needs when the training data has only one label.
        handleInvalid="keep",
    )
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=10, featureSubsetStrategy="0.4", seed=seed
    )
    return Pipeline(stages=[indexer, forest]).fit(
        repartition_deterministically(train_df, COLUMN_KEY, row_count)
    )


def predict(model: PipelineModel, columns: DataFrame) -> DataFrame:
    """Return a `predicted_label` and its `confidence` for each row of `examples`."""
    label, confidence = F.lit(NO_LABEL), F.lit(0.0)
    if model.stages:
        indexer, forest = model.stages
        columns = forest.transform(columns)
        label = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
        confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    return columns.select(
        *COLUMN_KEY,
        "split_name",
        "reviewed_label",
        label.alias("predicted_label"),
        confidence.alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute `precision` and `recall` for each label on the `test` split."""
    is_actual, is_predicted = (
        F.col(name) == F.col("label") for name in ("reviewed_label", "predicted_label")
    )
    true_positives = F.count_if(is_actual & is_predicted)
    return (
        predictions.filter(F.col("split_name") == "test")
        .withColumn(
            "label",
            F.explode(F.array_distinct(F.array("reviewed_label", "predicted_label"))),
        )
        .groupBy("label")
        .agg(
            F.count_if(is_actual).alias("test_columns"),
            F.try_divide(true_positives, F.count_if(is_predicted)).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_actual)).alias("recall"),
        )
    )


def _first_matching_shape(shapes: dict[str, str]) -> Column:
    value = F.col("value")
    return F.coalesce(
        *(F.when(value.rlike(rf"\A(?:{shapes[name]})\z"), name) for name in shapes)
    )
