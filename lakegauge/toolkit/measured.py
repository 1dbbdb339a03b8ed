"""Materialize intermediate tables and collect metrics during the write.

Iterative jobs, and jobs that choose a join strategy by size, would otherwise rescan each table just
to get its size or check for convergence. The write tasks collect the metrics, and Spark counts only
one attempt per partition, so the values stay exact when tasks are retried.
"""

import time

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import estimate_row_bytes, with_known_size

ROW_BYTES_COLUMN = "_row_bytes"
PATIENCE_SECONDS = 10


def materialize_with_metrics(
    rows: DataFrame, label: str, **metric_exprs: Column
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with its `rows`, `bytes` and any custom metrics.

    `metric_exprs` are numeric aggregates that may reference `ROW_BYTES_COLUMN`. They are zero for
    empty input.
    """
    metric_exprs = {
        "rows": F.count("*"),
        "bytes": F.sum(ROW_BYTES_COLUMN),
        **metric_exprs,
    }
    aggregates = [F.zeroifnull(expr).alias(name) for name, expr in metric_exprs.items()]
    observation = Observation()
    size_cols = {ROW_BYTES_COLUMN: estimate_row_bytes(rows)}
    observed_df = rows.withColumns(size_cols).observe(observation, *aggregates)
    table = materialize(observed_df.drop(ROW_BYTES_COLUMN), label)
    if _wait_for_metrics(observation):
        metrics = Row(**observation.get)
    else:
        metrics = table.withColumns(size_cols).select(aggregates).first()
    return with_known_size(table, metrics.bytes), metrics


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a table and record its size, so broadcast decisions need no extra scan."""
    return materialize_with_metrics(rows, label)[0]


def _wait_for_metrics(observation: Observation) -> bool:
    """Poll for the observed metrics and return whether they arrived before the timeout.

    A busy driver may drop the event that delivers them, which would make `get` block forever.
    """
    deadline = time.monotonic() + PATIENCE_SECONDS
    metrics_future = observation._jo.future()
    while time.monotonic() < deadline:
        if metrics_future.isCompleted():
            return True
        time.sleep(0.002)
    return False
