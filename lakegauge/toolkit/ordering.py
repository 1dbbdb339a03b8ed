"""Ordered window operations for groups that are too large for one task.

A standard window sends each group to a single task. These helpers instead range-partition the rows
into segments of roughly equal size. Windows run within each segment, and one summary row per
segment carries state across segment boundaries.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import get_shuffle_partitions


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows. `order_by` must have no ties."""
    segmented_df = _materialize_range_partitions(df, [*keys, *order_by])
    segment_keys = [*keys, "_segment"]
    offsets_df = _compute_partition_offsets(
        segmented_df.groupBy(*segment_keys).agg(F.sum(weight).alias("_weight")), keys
    )
    local_total = F.zeroifnull(
        F.sum(weight).over(_preceding_rows_window(segment_keys, order_by))
    )
    return (
        segmented_df.join(offsets_df, segment_keys)
        .withColumn(output_col, F.col("_carried") + local_total)
        .drop("_segment", "_carried")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number as `output_col`."""
    numbered_df = with_running_total(df, [], order_by, F.lit(1), output_col)
    return numbered_df.withColumn(output_col, F.col(output_col) + 1)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row, or null if none."""
    segmented_df = _materialize_range_partitions(df, [*keys, *order_by])
    segment_keys = [*keys, "_segment"]
    payload = F.struct(*columns)
    segment_window = Window.partitionBy(*keys).orderBy("_segment")
    boundaries_df = (
        segmented_df.groupBy(*segment_keys)
        .agg(F.max_by(payload, F.struct(*order_by)).alias("_last"))
        .select(*segment_keys, F.lag("_last").over(segment_window).alias("_carried"))
    )
    local_lag = F.lag(payload).over(
        Window.partitionBy(*segment_keys).orderBy(*order_by)
    )
    return (
        segmented_df.join(boundaries_df, segment_keys)
        .withColumn("previous", F.coalesce(local_lag, "_carried"))
        .drop("_segment", "_carried")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Up to `windowGroupLimitThreshold`, Spark limits each group within each task before the shuffle.
    For larger `n`, limiting salted subgroups first has the same effect.
    """
    spark = df.sparkSession

    def limit_groups(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = limit_groups(df.withColumn("_salt", salt), [*keys, "_salt"]).drop(
            "_salt", rank_col
        )
    return limit_groups(df, keys)


def _materialize_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize range partitions with their IDs so that all readers see the same boundaries."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_segment", F.spark_partition_id()
    )
    return materialize(partitioned_df, "segments")


def _compute_partition_offsets(
    segment_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each segment's offset, `_carried`: the `_weight` of its group's earlier segments."""
    if keys:
        offsets = F.sum("_weight").over(_preceding_rows_window(keys, ["_segment"]))
        return segment_totals.select(
            *keys, "_segment", F.zeroifnull(offsets).alias("_carried")
        )
    # Without grouping keys there is only one row per partition, so it is safe to collect.
    totals = segment_totals.fillna(0).toArrow().sort_by("_segment")
    offsets = pc.subtract(pc.cumulative_sum(totals["_weight"]), totals["_weight"])
    offsets_table = totals.select(["_segment"]).append_column("_carried", offsets)
    return F.broadcast(segment_totals.sparkSession.createDataFrame(offsets_table))


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
