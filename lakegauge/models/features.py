"""Column feature extraction and training helpers shared by the models."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import normalize_name_words, split_camel_case
from lakegauge.functions.numbers import share
from lakegauge.lake import COLUMN_HASH_KEY, Lake

TEST_ONE_IN = 5
ROWS_PER_TRAINING_TASK = 50_000


def column_features(
    lake: Lake, metrics: Mapping[str, Column], value_counts: DataFrame | None = None
) -> DataFrame:
    """Compute each column's counts, `null_share`, `distinct_share` and the mean of every metric.

    A metric is a boolean or integer expression over `value`. It is evaluated once per distinct
    value and summed as an integer, so the means do not depend on row order.
    """
    counts = lake.value_counts() if value_counts is None else value_counts
    row_count = F.col("row_count")
    column_stats = counts.groupBy(*COLUMN_HASH_KEY).agg(
        F.sum(row_count).alias("present_rows"),
        F.count("*").alias("distinct_values"),
        *(
            (F.sum(row_count * metric.cast("long")) / F.sum(row_count)).alias(name)
            for name, metric in metrics.items()
        ),
    )
    null_count = F.col("record_count") - F.col("present_rows")
    return (
        lake.sized_columns()
        .join(column_stats, COLUMN_HASH_KEY, "left")
        .fillna(0)
        .withColumn("null_share", share(null_count, "record_count"))
        .withColumn("distinct_share", share("distinct_values", "present_rows"))
    )


def tokenize_name(name_col: str) -> Column:
    """Split a name into distinct lowercase words, e.g. `birthDate` into `birth` and `date`."""
    words = F.split(normalize_name_words(split_camel_case(F.col(name_col))), " ")
    return F.array_distinct(F.array_remove(words, ""))


def feature_vector(scalars: Sequence[Column | str], *arrays: Column) -> Column:
    """Assemble numeric or boolean columns and numeric arrays into a `features` vector."""
    columns = (
        F.col(scalar) if isinstance(scalar, str) else scalar for scalar in scalars
    )
    feature_array = F.concat(
        F.array(*(column.cast("double") for column in columns)), *arrays
    )
    return array_to_vector(feature_array).alias("features")


def with_review_labels(
    df: DataFrame,
    reviews: DataFrame,
    keys: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest non-null `label_col` for each key as `output_col`, and assign a `split_name`.

    One in `TEST_ONE_IN` review IDs is held out as `test` and the rest are `train`. Rows without a
    label are `unlabelled`.
    """
    latest_reviews = (
        reviews.filter(F.col(label_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.max("review_id").alias("review_id"),
            F.max_by(label_col, "review_id").alias(output_col),
        )
    )
    split_name = (
        F.when(F.col("review_id").isNull(), "unlabelled")
        .when(F.col("review_id") % TEST_ONE_IN == 0, "test")
        .otherwise("train")
    )
    joined_df = df.join(latest_reviews, list(keys), "left")
    return joined_df.withColumn("split_name", split_name).drop("review_id")


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort based only on the data, so that seeded training is reproducible."""
    num_partitions = row_count // ROWS_PER_TRAINING_TASK + 1
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
