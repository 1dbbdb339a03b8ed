"""Broadcast and partitioning decisions based on data size and cluster size."""

import re
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

SPLITS_PER_CORE = 4

_SLOT_BYTES = 8
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

_measured_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_split_size(
    spark: SparkSession, total_size: int, min_size: int, max_size: int
) -> int:
    """Return a split size that gives each core several splits, clamped to the given bounds."""
    target_size = total_size // (
        SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return max(min_size, min(target_size, max_size))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the runtime broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    setting = setting or spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of `df` is within the broadcast threshold.

    The size is measured once and cached.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    if df not in _measured_bytes:
        renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        _measured_bytes[df] = (
            renamed_df.select(F.sum(estimate_row_bytes(renamed_df))).first()[0] or 0
        )
    return _measured_bytes[df] <= threshold


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    return sum(_bytes_of(F.col(field.name), field.dataType) for field in df.schema)


def with_known_size(df: DataFrame, size_bytes: int) -> DataFrame:
    """Cache a precomputed sum of `estimate_row_bytes` so that `fits_broadcast` can reuse it."""
    _measured_bytes[df] = size_bytes
    return df


def is_known_broadcastable(df: DataFrame) -> bool:
    """Like `fits_broadcast`, but return False instead of running a job if the size is unknown."""
    return df in _measured_bytes and fits_broadcast(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is known to fit; otherwise leave the join strategy to Spark."""
    return F.broadcast(df) if is_known_broadcastable(df) else df


def mark_as_subset(parent_df: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Mark `subset_df` as having only rows and columns of `parent_df`, possibly renamed.

    If the parent is known to be broadcastable, so is the subset. Otherwise `fits_broadcast`
    measures the subset separately.
    """
    return (
        with_known_size(subset_df, _measured_bytes[parent_df])
        if is_known_broadcastable(parent_df)
        else subset_df
    )


def repartition_round_robin(
    splits_df: DataFrame, num_partitions: int, group_col: str, split_index: Column
) -> DataFrame:
    """Assign each group's splits to partitions round-robin, which balances better than hashing."""
    partition_id = F.pmod(
        F.hash(group_col) + F.floor(split_index), F.lit(num_partitions)
    ).cast("int")
    return splits_df.repartitionById(num_partitions, partition_id)


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition `df` only if it has too few partitions to keep the cluster's cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, *partition_cols)


def _bytes_of(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes within a row. Fixed-width values are not read."""
    if isinstance(data_type, StringType | BinaryType):
        sizes = [F.zeroifnull(F.octet_length(value))]
    elif isinstance(data_type, StructType):
        sizes = [_bytes_of(value[field.name], field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        element_sizes = F.transform(
            value, lambda element: _bytes_of(element, data_type.elementType)
        )
        sizes = [
            F.zeroifnull(
                F.aggregate(
                    element_sizes, F.lit(0).cast("long"), lambda acc, x: acc + x
                )
            )
        ]
    elif isinstance(data_type, MapType | UserDefinedType):
        sizes = [F.octet_length(F.to_json(F.array(value)))]
    else:
        sizes = []
    return sum(sizes, F.lit(_SLOT_BYTES).cast("long"))
