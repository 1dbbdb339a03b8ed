"""Find rows and columns that match the values of a probe column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import literal_column
from lakegauge.functions.values import is_present
from lakegauge.lake import COLUMN_HASH_KEY, FILE_COLUMN_KEY, Lake, with_column_id
from lakegauge.toolkit.joins import join_lookup, with_bloom_filter
from lakegauge.toolkit.scratch import materialize


def matching_rows(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Semi-join `df` to `other_df` on the given columns cast to string, keeping duplicate rows."""
    probe = _distinct_values(other_df, other_column).toDF("_value")
    # Salt by source partition so that even identical rows can be spread across tasks.
    keyed = df.withColumns(
        {
            "_value": literal_column(column).cast("string"),
            "_part": F.spark_partition_id(),
        }
    )
    return join_lookup(keyed, probe, ["_value"], ["_part"], "left_semi").drop(
        "_value", "_part"
    )


def joinable_columns(lake: Lake, df: DataFrame, column: str) -> DataFrame:
    """Return all columns in the lake that share values with `column`, with match counts.

    Values are counted per file before being joined to its header, and those rejected by the
    probe's Bloom filter collapse into a single null group. The shuffle therefore carries no
    records, only the matching values and a few false positives.
    """
    probe = _distinct_values(df, column)
    values, may_match = with_bloom_filter(lake.file_values(), probe, ["value"])
    counts = values.groupBy(
        *FILE_COLUMN_KEY, F.when(may_match, F.col("value")).alias("value")
    ).count()
    column_ids = with_column_id(lake.file_columns()).select(
        *FILE_COLUMN_KEY, *COLUMN_HASH_KEY
    )
    counts = join_lookup(
        materialize(counts, "value-counts"), column_ids, FILE_COLUMN_KEY, ["value"]
    )
    totals = counts.groupBy(*COLUMN_HASH_KEY).agg(F.sum("count").alias("present_rows"))
    matches = (
        counts.dropna(subset="value")
        .groupBy(*COLUMN_HASH_KEY, "value")
        .agg(F.sum("count").alias("count"))
        .join(probe, "value", "left_semi")
        .groupBy(*COLUMN_HASH_KEY)
        .agg(F.sum("count").alias("matched_rows"), F.count("*").alias("shared_values"))
    )
    return lake.named(
        totals.join(matches, COLUMN_HASH_KEY)
        .withColumn("row_share", F.col("matched_rows") / F.col("present_rows"))
        .withColumn(
            "probe_coverage", F.try_divide("shared_values", F.lit(probe.count()))
        )
    )


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    values = df.select(literal_column(column).cast("string").alias("value"))
    return materialize(values.filter(is_present(F.col("value"))).distinct(), "probe")
