"""Store intermediate tables in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakegauge.toolkit import storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakegauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    parent = _scope_folder.get() or f"{get_shared_folder(spark)}/lakegauge-{app_id}"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if given, or a new path in the shared folder."""
    return output_folder or new_scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    Use this for work that persists its own results, such as one batch of a long-running job.
    DataFrames built inside the block must not be used after it exits.
    """
    folder = new_scratch_path(spark, "scope")
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system.delete(hadoop_path, True)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table to compute it once and truncate its lineage.

    Unlike a checkpoint, a written table gives the planner accurate size statistics and supports
    column pruning in later steps.
    """
    return store(df, new_scratch_path(df.sparkSession, label))
