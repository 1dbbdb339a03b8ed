"""A Parquet table with exactly-once batch commits for incremental jobs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegauge.toolkit import storage

MergeFunction = Callable[[DataFrame], DataFrame]

BATCHES_PER_SNAPSHOT = 32
_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Batch(NamedTuple):
    number: int
    is_snapshot: bool
    folder: str


def latest_by(
    keys: Sequence[str], order: Sequence[str] = ("batch_no",)
) -> MergeFunction:
    """Return a merge function that upserts on `keys`, keeping the row with the highest `order`."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("latest")
        return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")

    return merge


def summed_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums the batches' count increments by `keys`."""

    def merge(df: DataFrame) -> DataFrame:
        count_columns = [name for name in df.columns if name not in (*keys, "batch_no")]
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    return merge


class BatchTable:
    """A table stored as one subfolder per batch. Concurrent writers are not supported.

    A batch is committed once Spark writes its `_SUCCESS` marker. Partial writes are invisible to
    readers and each retry uses a new folder, so nothing is renamed, overwritten or deleted, and
    the table is as safe on an object store as on HDFS.

    A batch stores only changed rows. `merge` combines the rows of multiple batches, each tagged
    with its `batch_no`, into the table state; without it, batches are appended. Periodically a
    batch stores a snapshot of the merged state instead, and readers start from that snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._merge = merge or (lambda df: df)
        self._batches_per_snapshot = batches_per_snapshot

    def next_batch_no(self) -> int:
        """Return the last committed batch number plus one, or 0 for a new table."""
        return max((batch.number + 1 for batch in self._batches()), default=0)

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_no < self.next_batch_no()

    def commit(self, batch_no: int, df: DataFrame) -> None:
        """Commit a batch idempotently, skipping it if it or a later batch is already committed.

        Batches must arrive in ascending order, and rows within a batch must not require merging.
        Columns are matched by name; those missing from `df` are filled with null.
        """
        committed_batches = self._batches()
        if committed_batches and batch_no <= committed_batches[-1].number:
            return
        df = self._numbered(df, batch_no)
        batch_type = "changes"
        if len(committed_batches) >= self._batches_per_snapshot:
            merged_df = self._merge(self._rows(committed_batches).union(df))
            df = self._numbered(merged_df, batch_no)
            batch_type = "snapshot"
        folder = f"{self._path}/batch-{batch_no:010d}-{batch_type}-{uuid4().hex}"
        df.write.option(_WRITE_SUCCESS_MARKER, True).parquet(
            folder, mode="errorifexists"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to batch number `before`."""
        batches = self._batches(before)
        df = self._rows(batches)
        return (self._merge(df) if len(batches) > 1 else df).select(*self._schema.names)

    def _numbered(self, df: DataFrame, batch_no: int) -> DataFrame:
        return df.to(self._schema).withColumn("batch_no", F.lit(batch_no).cast("long"))

    def _rows(self, batches: list[_Batch]) -> DataFrame:
        schema = StructType(list(self._schema)).add("batch_no", "long")
        if not batches:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *(batch.folder for batch in batches)
        )

    def _batches(self, before: int | None = None) -> list[_Batch]:
        """List the committed batches in ascending order, starting at the latest snapshot."""
        names = storage.list_child_names(self._spark, self._path)
        batches = []
        for name in sorted(
            (name for name in names if name.startswith("batch-")), reverse=True
        ):
            _, batch_no, batch_type, _ = name.split("-")
            batch = _Batch(
                int(batch_no), batch_type == "snapshot", f"{self._path}/{name}"
            )
            is_in_range = before is None or batch.number < before
            if is_in_range and storage.exists(self._spark, f"{batch.folder}/_SUCCESS"):
                batches.append(batch)
                before = batch.number
                if batch.is_snapshot:
                    break
        return batches[::-1]
