"""Shared corpus utilities: tokenization, intermediate tables, and document filtering."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.session import default_settings
from lakegauge.sources.tables import read_table
from lakegauge.toolkit import storage
from lakegauge.toolkit.ordering import top_n_per_group
from lakegauge.toolkit.scratch import new_scratch_path

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE_SPACE}]+"
UNKNOWN_LANGUAGE = "und"

_ROW_GROUP_BYTES = 128 * 1024**2
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be several megabytes. By default Parquet buffers 100 rows before its first size check,
# and a reader may load an entire row group at once.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 4,
    "parquet.block.size": 32 * 1024**2,
    "compression": "zstd",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_hash() -> Column:
    """Return a `text_hash` column, used to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def language_or_unknown() -> Column:
    """Return the `lang` column with nulls replaced by `UNKNOWN_LANGUAGE`."""
    return F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))


def words(text: Column) -> Column:
    """Split text into words on whitespace. Java's regex whitespace class is ASCII-only."""
    return F.array_remove(F.split(text, r"\s"), "")


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning a single small file to avoid a one-task job."""
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    if len(files) == 1:
        file_system, path = storage.resolve_hadoop_path(
            spark, f"{data_dir}/documents.parquet"
        )
        if file_system.getContentSummary(path).getLength() <= _ROW_GROUP_BYTES:
            return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize `df` at a new path in the shared scratch directory. See `materialize_at`."""
    return materialize_at(df, new_scratch_path(df.sparkSession, label), partition_by)


def materialize_at(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new compressed Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, so Spark is configured to delete the upstream shuffle files
    immediately. A job then needs scratch space only for its largest step, not for all steps.
    """
    spark = df.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(
            path, "errorifexists", list(partition_by)
        )
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by one column, so that joins on that column shuffle only the other side."""

    spark: SparkSession
    name: str
    path: str
    column: str
    buckets: int

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table and clean up its upstream shuffle files."""
        writer = df.write.options(**_PARQUET_OPTIONS, path=self.path).bucketBy(
            self.buckets, self.column
        )
        with default_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            writer.saveAsTable(self.name, "parquet", "append")

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.spark.table(self.name)


@contextmanager
def bucketed_table(
    spark: SparkSession, path: str, column: str, buckets: int
) -> Iterator[BucketedTable]:
    """Yield a new bucketed table at `path` and drop it from the catalog on exit.

    The data files are kept, so existing DataFrames over the table remain valid.
    """
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    table = BucketedTable(spark, f"lakegauge_{uuid.uuid4().hex}", path, column, buckets)
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")


def bounded_sample(
    df: DataFrame, size: int, stratum: Column | None = None
) -> DataFrame:
    """Sample at most `size` distinct rows, per value of the boolean `stratum` if one is given.

    Sampling is hash-based, so the result does not depend on the partitioning. Rows are counted
    first so that only about twice the sample size is shuffled, regardless of the number of tasks.
    """
    stratified = df.withColumn("_stratum", F.lit(True) if stratum is None else stratum)
    counts = dict(stratified.groupBy("_stratum").count().collect())
    count = F.when(F.col("_stratum"), counts.get(True, 1)).otherwise(
        counts.get(False, 1)
    )
    row_hash = F.xxhash64(*df.columns)
    sampled = stratified.filter(F.pmod(row_hash, count) < 2 * size).distinct()
    return top_n_per_group(sampled, ["_stratum"], [row_hash], size, "_draw").select(
        *df.columns
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows of `docs` whose `doc_id` and `text_hash` are `kept` in `decisions`.

    Rows with the same id (including null) and the same text are deduplicated. Only rejected or
    non-unique ids are joined, and unique ids are joined on `doc_id` alone, so no shuffle is needed
    when there are few such exceptions.
    """
    by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    exceptions = materialize(
        by_id.filter(~F.col("kept") | (F.col("n") > 1)).drop("n"), "exceptions"
    )
    unique_docs = docs.join(
        exceptions, docs["doc_id"].eqNullSafe(exceptions["doc_id"]), "left_anti"
    )
    shared_ids = exceptions.filter("kept").select(F.col("doc_id").alias("shared_id"))
    if shared_ids.isEmpty():
        return unique_docs
    kept_keys = decisions.filter("kept").join(
        shared_ids, F.expr("doc_id <=> shared_id"), "left_semi"
    )
    kept_keys = materialize(kept_keys.select("doc_id", "text_hash"), "kept-rows")
    join_condition = docs["doc_id"].eqNullSafe(kept_keys["doc_id"]) & (
        text_hash() == kept_keys["text_hash"]
    )
    shared_id_docs = docs.join(kept_keys, join_condition, "left_semi")
    shared_id_docs = shared_id_docs.select(F.struct("*").alias("row"), text_hash())
    deduplicated = shared_id_docs.groupBy("row.doc_id", "text_hash").agg(
        F.first("row").alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
