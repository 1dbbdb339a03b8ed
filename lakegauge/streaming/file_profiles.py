"""Profile CSV files as they arrive in a folder tree."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegauge.plans.profile_catalog import ProfileCatalog
from lakegauge.sources.connection import Connection
from lakegauge.sources.listing import filter_csv_files
from lakegauge.streaming.runner import BYTES_PER_BATCH, start_foreach_batch
from lakegauge.toolkit import storage
from lakegauge.toolkit.measured import materialize_with_metrics
from lakegauge.toolkit.scratch import scratch_scope

FILES_PER_BATCH = 500_000

_NEW_FILE_SCHEMA = "file_path string, size_bytes long"


class FileProfileStream:
    """Watch `root` and add each new `.csv` file exactly once to the `catalog` in `folder`.

    The stream contains only paths and sizes. Files are read in blocks, as in a crawl. Files already
    in the catalog are skipped, so reprocessing a batch is idempotent.

    Streaming directly from the tree would load the full listing on the driver at each trigger, and
    would skip empty files and names starting with `_` or `.`. Instead, the executors list the tree
    and append new files to an arrival log, which the file stream reads.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self._spark = spark
        self._folder = folder
        file_system, root_path = storage.resolve_hadoop_path(spark, root)
        self._root = file_system.makeQualified(root_path).toString().rstrip("/")
        self._connection = Connection.local(self._root)
        self._arrivals = f"{folder}/arrivals"
        self.catalog = ProfileCatalog(spark, f"{folder}/table")

    def start(
        self, interval: str | None = None, bytes_per_batch: int = BYTES_PER_BATCH
    ) -> StreamingQuery:
        """Start profiling the files that have arrived since the last run.

        With an `interval`, each trigger also logs new files for the next trigger. A heartbeat
        stream ensures that every trigger runs a micro-batch, even when no files are pending.
        """
        if not storage.exists(self._spark, self._root):
            raise FileNotFoundError(f"There is no folder {self._root}")
        file_system, log_path = storage.resolve_hadoop_path(self._spark, self._arrivals)
        file_system.mkdirs(log_path)
        self._log_arrivals(bytes_per_batch)
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge="100000d"
        )
        files = reader.schema(_NEW_FILE_SCHEMA).parquet(self._arrivals)
        heartbeat = self._spark.readStream.format("rate-micro-batch")
        heartbeat = heartbeat.options(rowsPerBatch=1, numPartitions=1)
        events = files.unionByName(heartbeat.load(), allowMissingColumns=True).select(
            *files.columns
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.catalog.add_files(
                self._connection, batch_df.dropna().dropDuplicates(["file_path"])
            )
            if interval:
                self._log_arrivals(bytes_per_batch)

        return start_foreach_batch(events, process_batch, self._folder, interval)

    def _log_arrivals(self, bytes_per_batch: int) -> None:
        """Append newly discovered files to the arrival log, writing one part file per micro-batch."""
        with scratch_scope(self._spark):
            logged_files = self._spark.read.schema(_NEW_FILE_SCHEMA).parquet(
                self._arrivals
            )
            files = filter_csv_files(self._connection.tree().list_files(self._spark))
            new_files = files.select(*logged_files.columns).join(
                logged_files.hint("merge"), "file_path", "left_anti"
            )
            new_files, metrics = materialize_with_metrics(
                new_files, "arrivals", content=F.sum("size_bytes")
            )
            batch_count = math.ceil(
                max(metrics.content / bytes_per_batch, metrics.rows / FILES_PER_BATCH)
            )
            if metrics.rows:
                new_files.repartition(min(batch_count, metrics.rows)).write.parquet(
                    self._arrivals, "append"
                )
