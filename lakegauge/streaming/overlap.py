"""Incrementally update the value overlap between tables as rows arrive in any of them."""

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegauge.lake import Lake
from lakegauge.operators.overlap import (
    COUNTS,
    compare_columns_by_attributes,
    with_percentages,
)
from lakegauge.operators.value_classes import ValueClasses
from lakegauge.sinks.batch_table import BatchTable, summed_by
from lakegauge.streaming.runner import digest_columns, start_update_stream
from lakegauge.toolkit.scratch import materialize

_PAIR_KEYS = ["first_table", "second_table", "column1", "column2"]
_PAIRS_SCHEMA = """
    first_table string, second_table string, column1 string, column2 string,
    n1 long, n2 long, m long, m2 long"""


class OverlapStream:
    """Maintain overlap statistics for every pair of columns from different tables.

    Each overlap count is a sum over values, so only the values in a batch can change it. The job
    computes the overlap of those values before and after the batch and stores the delta. Matching
    rows are therefore counted no matter how far apart they arrive.

    The streaming state is keyed by value digest and stores the value's count in every column. A
    batch looks up only its own values, so its cost does not grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._pairs = BatchTable(
            spark, f"{folder}/table", _PAIRS_SCHEMA, summed_by(_PAIR_KEYS)
        )

    def start(
        self, tables: Mapping[str, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Start processing rows added since the last run. Every run must use the same tables."""
        tables = dict(sorted(tables.items()))
        lake = Lake.of_tables(tables)
        column_counts = [len(table.columns) for table in tables.values()]
        table_offsets = F.lit(list(itertools.accumulate(column_counts, initial=0)))
        column_index = (table_offsets[F.col("file_id")] + F.col("column_no")).alias(
            "slot"
        )
        columns_df = lake.file_columns().select("*", column_index)

        cells = lake.file_values().select(
            digest_columns("value").alias("value"), column_index
        )
        value_counts = F.array(
            *(F.count_if(F.col("slot") == i) for i in range(sum(column_counts)))
        )
        totals = cells.groupBy("value").agg(value_counts.alias("totals"))
        totals = totals.select("value", F.posexplode("totals").alias("slot", "total"))
        combined_df = cells.unionByName(
            totals.filter("total > 0"), allowMissingColumns=True
        )
        return start_update_stream(
            combined_df,
            self._pairs,
            self._folder,
            interval,
            lambda batch_df: _compute_count_deltas(batch_df, columns_df),
        )

    def read(self) -> DataFrame:
        """Return one row per column pair, including pairs with no matches."""
        return with_percentages(self._pairs.read())


def _compute_count_deltas(batch_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Compute count deltas per column pair from a batch of new cells and updated value totals."""
    total_count = F.max("total")
    batch_count = F.count_if(F.isnull("total"))
    snapshots = F.create_map(
        F.lit("before"), total_count - batch_count, F.lit("after"), total_count
    )
    affected_df = materialize(
        batch_df.groupBy("value", "slot").agg(snapshots.alias("moments")), "touched"
    )
    # Columns are only compared within a schema, so treat the two snapshots as separate schemas.
    counts = affected_df.join(F.broadcast(columns_df), "slot").select(
        F.explode("moments").alias("schema_name", "row_count"),
        "table_name",
        "column_name",
        "value",
    )
    columns_df = columns_df.withColumn(
        "schema_name", F.explode(F.lit(["before", "after"]))
    )
    sign = F.when(F.col("schema_name") == "after", 1).otherwise(-1)
    return (
        compare_columns_by_attributes(
            columns_df, ValueClasses.of_named(counts.filter("row_count > 0"))
        )
        .groupBy(*_PAIR_KEYS)
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in COUNTS))
    )
