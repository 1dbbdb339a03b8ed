"""Helpers for running Structured Streaming queries in micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from lakegauge.session import default_settings, clone_session
from lakegauge.sinks.batch_table import BatchTable
from lakegauge.toolkit.scratch import scratch_scope

BYTES_PER_BATCH = 256 * 1024**3
DIGEST_BYTES = 16
COALESCED_BATCH_COUNT = 64
# Defaults that the session can override. RocksDB keeps state on executor disks instead of the heap,
# and changelog checkpointing writes only the state that each batch changed.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For jobs that count their own keys. Spark's state row count metric costs an extra lookup per key.
NO_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream, regardless of file age.

    `state_partitions` sets the number of state store partitions and defaults to the session's
    shuffle partitions. The number is fixed by the first run, and every batch commits every
    partition, even if little has changed.
    """
    if state_partitions:
        spark = clone_session(spark, {"spark.sql.shuffle.partitions": state_partitions})
    return create_file_stream_reader(spark, schema, bytes_per_batch).parquet(folder)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, bytes_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that caps batch size and lifts the default one-week file age limit."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge="100000d")


def digest_columns(*columns: str) -> Column:
    """Hash `columns` into a 16-byte digest for use as a fixed-size state key."""
    return _digest(
        F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    )


def to_state_key(text: Column) -> Column:
    """Convert `text` to a binary state key, hashing it unless it is shorter than a digest."""
    is_short = F.octet_length(text) < DIGEST_BYTES
    return F.when(is_short, text.cast("binary")).otherwise(_digest(text))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the distinct `keys` not seen in any earlier batch. Only the keys are kept in state.

    `dropDuplicates` alone would shuffle every row, so keys are first deduplicated within each task
    to prevent skew from hot keys. They are shuffled in sorted runs to improve the locality of
    state store lookups.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, COALESCED_BATCH_COUNT)):
            table = pa.Table.from_batches(chunk)
            distinct = table.group_by(table.schema.names, use_threads=False).aggregate(
                []
            )
            ordered = distinct.sort_by(
                [(name, "ascending") for name in table.schema.names]
            )
            yield from ordered.cast(table.schema).to_batches(len(chunk[0]))

    keys_df = stream.select(*keys)
    return (
        keys_df.mapInArrow(deduplicate_partition, keys_df.schema)
        .dropDuplicates()
        .withColumn("is_new", F.lit(True))
    )


def start_deduplicated_stream(
    stream: DataFrame,
    table: BatchTable,
    folder: str,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Deduplicate rows within and across batches, apply `transform`, and write to `table`."""
    keyed_df = stream.select(
        digest_columns(*stream.columns).alias("digest"), F.struct("*").alias("row")
    )
    combined_df = keyed_df.unionByName(
        deduplicate_stream(keyed_df, ["digest"]), allowMissingColumns=True
    )

    def transform_new_rows(batch_df: DataFrame) -> DataFrame:
        deduplicated_df = batch_df.groupBy("digest").agg(
            F.first("row", ignorenulls=True).alias("row"),
            F.bool_or("is_new").alias("is_new"),
        )
        return transform(deduplicated_df.filter("is_new").select("row.*"))

    return start_update_stream(
        combined_df, table, folder, trigger_interval, transform_new_rows
    )


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each batch and its 1-based number.

    Delivery is at least once: a batch may be replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id + 1)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
    )
    # A query copies its session's settings when it starts.
    with default_settings(stream.sparkSession, STATE_STORE_CONF):
        return writer.start()


def start_update_stream(
    stream: DataFrame,
    table: BatchTable,
    folder: str,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Write the rows updated by each batch of a streaming aggregation to `table`, exactly once."""

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        if table.has_batch(batch_number):
            # Spark only commits a batch's state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_number, transform(batch_df))

    return start_foreach_batch(stream, write_batch, folder, trigger_interval)


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES))
