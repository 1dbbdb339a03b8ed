"""Partitioning-aware strategies for materializing and joining DataFrames."""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.session import default_settings
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize, new_scratch_path

_BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class Partitioning:
    """Default strategy for data with no known partitioning.

    Attributes:
        columns: Partitioning columns that must be retained, and grouped by, to avoid a shuffle.
    """

    columns: tuple[str, ...] = ()

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` without repartitioning it."""
        return materialize(df, label)

    def joining(self, spark: SparkSession) -> AbstractContextManager:
        """Return a context for running `join` plans. Outside it they work, but shuffle more."""
        return nullcontext()

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        salt_by: Sequence[str],
    ) -> DataFrame:
        """Run an inner `join_lookup` on two DataFrames that share this partitioning."""
        return join_lookup(df, lookup, keys, salt_by)


@dataclass(frozen=True)
class BucketPartitioning(Partitioning):
    """Strategy for data in `count` buckets by `columns`. Each key's rows must fit in one task."""

    count: int = 1

    def gather(self, df: DataFrame, label: str, order_by: Sequence[str]) -> DataFrame:
        """Repartition `df` into buckets and write it, sorted by `order_by` to aid compression."""
        return self.store(df.repartition(self.count, *self.columns), label, order_by)

    def store(
        self, df: DataFrame, label: str, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a bucketed table and drop its catalog entry. The returned DataFrame stays valid."""
        spark = df.sparkSession
        table_name = f"lakegauge_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.count, *self.columns).sortBy(
            *self.columns, *order_by
        )
        try:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=new_scratch_path(spark, label),
                compression="zstd",
            )
            return spark.table(table_name).select("*")
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def joining(self, spark: SparkSession) -> AbstractContextManager:
        return default_settings(spark, _BUCKET_JOIN_CONF)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        salt_by: Sequence[str],
    ) -> DataFrame:
        return df.join(lookup.hint("merge"), [*self.columns, *keys])

    def attach(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Join a `lookup` that has few rows per bucket key, shuffling only the lookup.

        `keys` are compared with range predicates because, by default, Spark would also shuffle
        `df` if the join had more equality conditions than bucket columns.
        """
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        joined_df = df.join(
            lookup.withColumnsRenamed(key_aliases).hint("merge"), list(self.columns)
        )
        for key, alias in key_aliases.items():
            joined_df = joined_df.filter(F.col(key).between(F.col(alias), F.col(alias)))
        return joined_df.drop(*key_aliases.values())
