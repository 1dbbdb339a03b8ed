"""A persistent catalog of column comparisons, updated incrementally by schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.names import is_table_path, top_folder
from lakegauge.functions.numbers import percentage
from lakegauge.operators.overlap import (
    COUNTS,
    compare_columns_by_attributes,
    with_percentages,
)
from lakegauge.operators.value_classes import PAIR_KEY, ValueClasses
from lakegauge.sinks.batch_table import BatchTable, latest_by
from lakegauge.sources.csv_files import StoredScan
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize, scratch_scope

_SCHEMA = """
    schema_name string, first_table string, second_table string, column1 string, column2 string,
    update_no long,
    before struct<n1: long, n2: long, m: long, m2: long>,
    after struct<n1: long, n2: long, m: long, m2: long>"""


class OverlapCatalog:
    """Stores the current and previous overlap counts of every column pair.

    Lakes are passed as DataFrames with `file_path` and `file_bytes` columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = BatchTable(spark, path, _SCHEMA, latest_by(PAIR_KEY))

    def load(self, files: DataFrame) -> None:
        """Compute overlap for the full lake and commit it as update 0, unless already loaded."""
        if not self._table.has_batch(0):
            with scratch_scope(self._spark):
                self._table.commit(
                    0, _compute_overlap_counts(files).withColumn("update_no", F.lit(0))
                )

    def update(self, update_no: int, files: DataFrame, changed: DataFrame) -> None:
        """Recompute overlap for schemas with a `file_path` in `changed` and commit the differences.

        `files` is the current snapshot of the lake. Update numbers increase from 1. Retries are
        idempotent: a committed update is skipped and an incomplete one restarts from scratch.
        """
        if self._table.has_batch(update_no):
            return
        path = F.col("file_path")
        with scratch_scope(self._spark):
            schemas = (
                changed.filter(is_table_path(path)).select(top_folder(path)).distinct()
            )
            schemas = materialize(schemas.toDF("schema_name"), "schemas")
            files = files.withColumn("schema_name", top_folder(path))
            stored = self._table.read().select(
                *PAIR_KEY, F.col("after").alias("before")
            )
            before = join_lookup(
                stored, schemas, ["schema_name"], PAIR_KEY, "left_semi"
            )
            after = _compute_overlap_counts(
                join_lookup(files, schemas, ["schema_name"], ["file_path"], "left_semi")
            )
            differences = before.join(after, PAIR_KEY, "full").filter(
                "before IS DISTINCT FROM after"
            )
            self._table.commit(
                update_no, differences.withColumn("update_no", F.lit(update_no))
            )

    def comparisons(self) -> DataFrame:
        """Return the current counts and percentages for every column pair."""
        current = self._table.read().filter(F.col("after").isNotNull())
        return with_percentages(current.select(*PAIR_KEY, "after.*"))

    def changes(self, update_no: int) -> DataFrame:
        """Return the column pairs added, removed or changed by the given update."""
        change_kind = (
            F.when(F.col("before").isNull(), "added")
            .when(F.col("after").isNull(), "removed")
            .otherwise("changed")
        )
        forward_percentages = {
            side: F.when(F.col(side).isNotNull(), percentage(f"{side}.m", f"{side}.n1"))
            for side in ("before", "after")
        }
        changed = self._table.read(before=update_no + 1).filter(
            F.col("update_no") == update_no
        )
        return changed.select(
            *PAIR_KEY,
            change_kind.alias("change_kind"),
            *(F.col(f"{side}.m").alias(f"m_{side}") for side in forward_percentages),
            *(
                value.alias(f"forward_{side}")
                for side, value in forward_percentages.items()
            ),
        )


def _compute_overlap_counts(files: DataFrame) -> DataFrame:
    table_files = files.filter(is_table_path(F.col("file_path"))).select(
        "file_path", "file_bytes"
    )
    lake = StoredScan(table_files).lake()
    pairs = compare_columns_by_attributes(lake.table_columns(), ValueClasses.of(lake))
    return pairs.select(*PAIR_KEY, F.struct(*COUNTS).alias("after"))
