"""Publish a copy of a lake with PII columns pseudonymized and referential integrity preserved."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, TABLE_KEY, Lake, field_at, collect_sorted_list
from lakegauge.operators.foreign_keys import CHILD, PARENT, infer_foreign_keys
from lakegauge.operators.pii import NO_LABEL, label_columns
from lakegauge.operators.references import RECORD_KEY
from lakegauge.sinks.editions import get_latest_version_path, new_edition
from lakegauge.toolkit.graphs import connected_components
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize, store


def columns_to_mask(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Return columns with a `pii_label` and those transitively linked to them in either direction.

    Leaving a linked column unmasked would expose the original values and break its joins. Each one
    inherits the label of the first labelled column in its connected component, identified by
    `labelled_table` and `labelled_column`. A directly labelled column references itself.
    """

    def to_node(names: list[str]) -> Column:
        return F.struct(
            *(F.col(name).alias(field) for name, field in zip(names, COLUMN_KEY))
        )

    reason = F.min(F.struct("table_name", "column_name", "pii_label")).alias("reason")
    pii_columns = labels.filter(F.col("pii_label") != NO_LABEL).groupBy(
        to_node(COLUMN_KEY).alias("node")
    )
    pii_columns = materialize(pii_columns.agg(reason), "personal-columns")
    edges = links.select(
        to_node(CHILD).alias("source"), to_node(PARENT).alias("target")
    )
    components = connected_components(edges)
    pii_components = components.join(pii_columns, "node").groupBy("component")
    pii_components = materialize(
        pii_components.agg(F.min("reason").alias("reason")), "tainted"
    )
    linked_columns = join_lookup(
        components, pii_components, ["component"], ["node"]
    ).select("node", "reason")
    masked_columns = pii_columns.union(
        linked_columns.join(pii_columns, "node", "left_anti")
    )
    reason_fields = ("labelled_table", "labelled_column", "pii_label")
    return masked_columns.select("node.*", "reason.*").toDF(*COLUMN_KEY, *reason_fields)


@dataclass(frozen=True)
class MaskedLake:
    """A masked lake in a folder. Each run publishes a version that replaces the previous one."""

    spark: SparkSession
    folder: str

    def publish(
        self,
        lake: Lake,
        secret: str,
        labels: DataFrame | None = None,
        links: DataFrame | None = None,
    ) -> None:
        """Replace each value in the `columns_to_mask` with the SHA-256 of `<secret>:<value>`.

        Masking is deterministic across tables, so counts, keys and joins are preserved.
        Missing values become SQL NULLs; extra fields and records from unknown files are dropped.
        `labels` defaults to rule-based PII detection and `links` to the inferred foreign keys.
        """
        if not secret:
            raise ValueError("Without a secret, anyone could recompute the pseudonyms")
        # Use a scalar subquery: a literal would leak the secret into query plans and event logs.
        secret_prefix = self.spark.createDataFrame(
            pa.table({"prefix": [f"{secret}:"]})
        ).scalar()

        def mask_value(value: Column, position: Column) -> Column:
            pseudonym = F.sha2(F.concat("prefix", value), 256)
            return F.when(F.col("masks")[position], pseudonym).otherwise(value)

        def is_masked(value: Column, position: Column) -> Column:
            return F.col("masks")[position] & value.isNotNull()

        with new_edition(self.spark, self.folder) as version_path:
            lake = lake.gathered()
            labels = label_columns(lake) if labels is None else labels
            masked_columns = columns_to_mask(
                labels, infer_foreign_keys(lake) if links is None else links
            )
            masked_columns = store(masked_columns, f"{version_path}/masked_columns")
            metadata_columns = ["file_id", *TABLE_KEY, "file_name", "column_names"]
            files = store(lake.files.select(*metadata_columns), f"{version_path}/files")

            columns = join_lookup(
                lake.file_columns(), masked_columns, COLUMN_KEY, ["file_id"], "left"
            )
            masks = collect_sorted_list(F.isnotnull("pii_label"), "column_no").alias(
                "masks"
            )
            file_masks = files.join(
                columns.groupBy("file_id").agg(masks), "file_id", "left"
            )
            values = F.transform("column_names", lambda _, position: field_at(position))
            records = lake.records_with(materialize(file_masks, "masks"))
            records.withColumns({"clear": values, "prefix": secret_prefix}).select(
                *RECORD_KEY,
                *metadata_columns[1:],
                F.transform("clear", mask_value).alias("field_values"),
                F.size(F.filter("clear", is_masked)).alias("masked_fields"),
            ).write.parquet(f"{version_path}/records")

    def records(self) -> DataFrame:
        """Return each record with its file metadata, `field_values` and `masked_fields` count."""
        return self._read("records")

    def masked_columns(self) -> DataFrame:
        """Return the `columns_to_mask` result used to create this copy."""
        return self._read("masked_columns")

    def lake(self) -> Lake:
        """Return the masked copy as a `Lake` that supports the same analyses as the original."""
        files = self._read("files").withColumnRenamed("column_names", "header_names")
        return Lake.landed(files, self.records().select(*RECORD_KEY, "field_values"))

    def _read(self, subpath: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{get_latest_version_path(self.spark, self.folder)}/{subpath}"
        )
