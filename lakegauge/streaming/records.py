"""Compute column statistics and manifest alerts from a stream of landed records.

Both jobs take a `Lake` whose records are a streaming DataFrame and whose files are a static table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegauge.functions.values import is_number
from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, Lake
from lakegauge.operators.conformance import violation_alerts
from lakegauge.session import default_settings
from lakegauge.sinks.batch_table import BatchTable, latest_by
from lakegauge.streaming.runner import (
    NO_STATE_ROW_TRACKING_CONF,
    deduplicate_stream,
    to_state_key,
    start_update_stream,
)

_STATS_SCHEMA = """
    schema_name string, table_name string, column_name string, cell_count long, null_cells long,
    distinct_values long, number_cells long, min_length int, max_length int"""
_COUNT_COLUMNS = ["cell_count", "null_cells", "distinct_values", "number_cells"]

_ALERTS_SCHEMA = """
    file_id long, column_name string, schema_name string, table_name string,
    bad_rows long, first_row_no long, first_bad_value string"""


class ColumnStatsStream:
    """Maintain running counts, min/max lengths and exact distinct counts for every table column.

    The state store holds at most a digest of each distinct value, and each batch writes only its
    contribution to the column statistics. The cost of a batch is thus independent of the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = BatchTable(spark, f"{folder}/table", _STATS_SCHEMA, _merge_stats)

    def start(self, lake: Lake, interval: str | None = None) -> StreamingQuery:
        """Start aggregating the records that have landed since the last run."""
        value, cells = F.col("value"), lake.cells()
        digests = cells.filter(value.isNotNull()).withColumn(
            "digest", to_state_key(value)
        )
        distinct_values = deduplicate_stream(digests, [*COLUMN_HASH_KEY, "digest"])
        cell_metrics = cells.select(
            *COLUMN_HASH_KEY,
            F.length(value).alias("length"),
            is_number(value).alias("is_number"),
        )

        def aggregate_by_column(batch_df: DataFrame) -> DataFrame:
            is_cell = F.col("digest").isNull()
            column_stats = batch_df.groupBy(*COLUMN_HASH_KEY).agg(
                F.count_if(is_cell).alias("cell_count"),
                F.count_if(is_cell & F.col("length").isNull()).alias("null_cells"),
                F.count("digest").alias("distinct_values"),
                F.count_if("is_number").alias("number_cells"),
                F.min("length").alias("min_length"),
                F.max("length").alias("max_length"),
            )
            return lake.named(column_stats)

        combined_df = cell_metrics.unionByName(
            distinct_values, allowMissingColumns=True
        )
        with default_settings(combined_df.sparkSession, NO_STATE_ROW_TRACKING_CONF):
            return start_update_stream(
                combined_df, self._table, self._folder, interval, aggregate_by_column
            )

    def read(self) -> DataFrame:
        """Return one row of statistics per column with at least one record."""
        return self._table.read()


class ManifestAlertStream:
    """Maintain one alert per file and column whose values violate the manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        merge_fn = latest_by(["file_id", "column_name"])
        self._table = BatchTable(spark, f"{folder}/table", _ALERTS_SCHEMA, merge_fn)

    def start(
        self, lake: Lake, manifest: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start validating the records that have landed since the last run."""
        return start_update_stream(
            violation_alerts(lake, manifest), self._table, self._folder, interval
        )

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._table.read()


def _merge_stats(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*COLUMN_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
    )
