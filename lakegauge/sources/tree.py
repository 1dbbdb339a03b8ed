"""Distributed listing and reading of a folder tree.

Spark's built-in file sources skip names starting with `_` or `.`, fail on the first folder that
denies access, and hold the full listing on the driver. That makes them unsuitable for a data lake
inventory, so this module keeps the listing in a DataFrame and reads byte ranges in executor tasks.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakegauge.sources import tasks, transports
from lakegauge.toolkit.measured import materialize_with_metrics
from lakegauge.toolkit.sizing import get_shuffle_partitions

ENTRIES_PER_TASK = 20_000
BYTES_PER_TASK = 128 * 1024**2

# Pickle the task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tasks)
cloudpickle.register_pickle_by_value(transports)


@dataclass(frozen=True)
class FileTree:
    """The files under `root` on the storage backend opened by `connect`.

    Attributes:
        max_tasks: Maximum number of concurrent tasks, if the backend limits connections.
        is_slow: Whether staging a copy in the cluster's shared folder is cheaper than rereading.
    """

    connect: Callable[[], transports.Transport] = field(repr=False)
    root: str
    max_tasks: int | None = None
    is_slow: bool = False

    def list_files(
        self, spark: SparkSession, budget: int = ENTRIES_PER_TASK
    ) -> DataFrame:
        """Recursively list every `file_path`, relative to the root, with its `size_bytes`.

        Folders that cannot be listed are included with `problem` set to denied or missing. Each
        task traverses subfolders until it has seen `budget` entries and defers the rest to the next
        pass, so large subtrees are distributed across tasks regardless of their depth.
        """
        walk = partial(tasks.walk, budget=budget)
        is_unvisited = F.col("problem").eqNullSafe(tasks.STATUS_UNVISITED)
        folders = spark.range(0, 1, numPartitions=1).select(
            F.lit("").alias("file_path")
        )
        listing = None
        while True:
            entries_df = self.map(folders, walk, "size_bytes long, problem string")
            entries_df, metrics = materialize_with_metrics(
                entries_df, "listing", unvisited=F.count_if(is_unvisited)
            )
            visited_df = entries_df.where(~is_unvisited)
            listing = visited_df if listing is None else listing.union(visited_df)
            if metrics.unvisited == 0:
                return listing
            folders = entries_df.where(is_unvisited).select("file_path")
            folders = folders.repartition(
                self._allowed(get_shuffle_partitions(spark)), "file_path"
            )

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Read each `file_path` from `start` to `end` into `content`; set `problem` if inaccessible."""
        return self.map(ranges, tasks.fetch, "content binary, problem string")

    def map(
        self, df: DataFrame, task_fn: tasks.TaskFunction, added_columns: str
    ) -> DataFrame:
        """Run `task_fn` on each partition of `df`, with one storage connection per task."""
        schema = StructType(
            [*df.schema, *StructType.fromDDL(added_columns)]
        ).toNullable()
        mapper = tasks.make_arrow_mapper(
            self.connect, self.root, task_fn, to_arrow_schema(schema)
        )
        return df.mapInArrow(mapper, schema)

    def tasks_for(self, spark: SparkSession, total_bytes: int) -> int:
        """Return the number of tasks to use for reading `total_bytes`."""
        parallelism = spark.sparkContext.defaultParallelism
        return self._allowed(max(parallelism, total_bytes // BYTES_PER_TASK))

    def _allowed(self, requested_tasks: int) -> int:
        return min(requested_tasks, self.max_tasks or requested_tasks)
